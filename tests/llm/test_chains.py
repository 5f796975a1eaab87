"""The parts that find repeated passages, against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from kasa.llm import passages
from kasa.llm.text import Texts


def test_the_tree_finds_the_best_value_of_every_range():
    pick = random.Random(3)
    tree, values = passages.BestInRange(20), [passages.BestInRange.NOTHING] * 21
    for step in range(5000):
        place = pick.randrange(1, 21)
        values[place] = (pick.random(), step) if pick.random() < 0.6 else passages.BestInRange.NOTHING
        tree.put(place, values[place])
        first, last = pick.randrange(1, 21), pick.randrange(21)
        assert tree.best(first, last) == max(values[first : last + 1], default=passages.BestInRange.NOTHING)


def test_fewer_runs_cover_the_same_words():
    pick = random.Random(4)
    for _ in range(1000):
        begins = [(doc, pick.randrange(40)) for doc in range(2) for _ in range(pick.randrange(9))]
        runs = np.array([(doc, pick.randrange(5), at, at + pick.randrange(1, 12), 0, 0) for doc, at in begins], dtype=np.int64).reshape(-1, 6)
        kept = passages._covering(runs)
        words = [{(row[0], word) for row in rows.tolist() for word in range(row[2], row[3])} for rows in (runs, kept)]
        assert words[0] == words[1]
        # No kept run lies within the others.
        assert all(a[0] != b[0] or a[3] < c[2] or a[0] != c[0] for a, b, c in zip(kept, kept[1:], kept[2:]))


def test_runs_that_repeat_are_never_left_out():
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared = [words(50), words(51), words(75), words(140)]
    texts = [" ".join(words(pick.randrange(30)) + part + words(pick.randrange(30))) for part in shared * 2]
    rows = Texts.of(pa.array(texts))
    every = [value for size in (passages.SEED_WORDS, passages.LONG_SEED_WORDS) for value in passages.seeds(rows, size)[0].tolist()]
    repeated = np.zeros(1 << 17, dtype=np.uint8)
    for value in {value for value in every if every.count(value) > 1}:
        place = value & (len(repeated) * 8 - 1)
        repeated[place >> 3] |= 1 << (place & 7)
    h, at = rows.windows(passages.MIN_WORDS)
    values, counts = np.unique(h, return_counts=True)
    expected = set(at[np.isin(h, values[counts > 1])].tolist())
    found = set(passages.whole_runs(rows, repeated)[1].tolist())
    assert len(expected) == 2 * (1 + 2 + 26 + 91) and expected <= found
    assert len(found) < len(at)
