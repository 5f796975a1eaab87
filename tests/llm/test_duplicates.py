from __future__ import annotations

import random

import numpy as np
import pytest

from kasa.llm import passages, simhash, vectors
from kasa.llm.components import connected_components


def _groups(n, linked):
    """Smallest index reachable from each, by plain search."""
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len({roots[i] for i in range(201)}) == 1 == len({roots[i] for i in range(1000, 1300)})
    assert len(set(roots.values())) == 2
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_are_all_linked(monkeypatch, spark):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 200)
    monkeypatch.setattr(simhash, "DIRECT_SIZE", 50)
    pick = np.random.default_rng(3)
    values = pick.integers(0, 2**63, 1500, dtype=np.uint64)
    near = values[:500] ^ (np.uint64(1) << pick.integers(0, 63, 500).astype(np.uint64)) ^ np.uint64(1 << 63)
    values = np.unique(np.concatenate([values, near]))
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    close = [(i, int(j)) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2)]
    assert _groups(len(values), [(place[r.a], place[r.b]) for r in links]) == _groups(len(values), close)


def test_one_document_of_each_group_stays(documents, odd_rows):
    kept = simhash.first_of_each_group(documents(odd_rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 5, 7, 8]
    assert simhash.first_of_each_group(documents([])).count() == 0


def _words(pick, n):
    return [f"{pick.choice('abcdefgh')}{pick.randrange(9000)}" for _ in range(n)]


def test_passages_with_changes_are_found_and_cut(documents):
    pick = random.Random(1)
    passage = _words(pick, 80)
    changed = ["new" if i % 11 == 7 else word for i, word in enumerate(passage)]
    lead, tail = _words(pick, 33), _words(pick, 20)
    rows = [(1, _words(pick, 100) + passage), (2, lead + changed + tail), (3, _words(pick, 90)), (4, _words(pick, 30) + passage[:40])]
    table = documents([(i, "\n".join(words)) for i, words in rows])
    found = passages.repeated_passages(table).collect()
    assert [(r.doc_id, r.begin_word, r.end_word, r.earlier_doc_ids) for r in found] == [(2, 33, 113, [1])]
    cut = {r.doc_id: r for r in passages.without_repeated_passages(table).collect()}
    assert cut[2].text.split() == lead + tail and cut[2].n_chars == len(cut[2].text)
    assert all(cut[i].text.split() == words for i, words in rows if i != 2)


def test_a_changed_passage_after_a_long_equal_one_is_found(documents):
    pick = random.Random(4)
    equal, passage = _words(pick, 200), _words(pick, 60)
    changed = [word for i in range(0, 60, 9) for word in [*passage[i : i + 9], "new"]][:-1]
    rows = [(1, equal + _words(pick, 100) + passage), (2, equal + _words(pick, 100) + changed)]
    found = passages.repeated_passages(documents([(i, " ".join(words)) for i, words in rows])).collect()
    assert sorted((r.begin_word, r.end_word) for r in found) == [(0, 200), (300, 300 + len(changed))]


def test_fifty_equal_words_are_found_in_one_earlier_document_only(documents):
    pick = random.Random(6)
    passage, apart = _words(pick, 50), _words(pick, 60)
    around = lambda words: _words(pick, 40) + words + _words(pick, 40)
    parts = [passage[:24], passage[24:], passage, passage, apart[:30], apart[30:], apart]
    table = documents([(i, " ".join(around(words))) for i, words in enumerate(parts, 1)])
    found = passages.repeated_passages(table).collect()
    assert [(r.doc_id, r.begin_word, r.end_word, r.earlier_doc_ids) for r in found] == [(4, 40, 90, [3])]


def test_passages_of_odd_tables(documents, odd_rows):
    table = documents(odd_rows)
    assert {r.doc_id for r in passages.repeated_passages(table).collect()} == {6}
    cut = passages.without_repeated_passages(table)
    assert cut.count() == len(odd_rows) and cut.columns == table.columns
    assert passages.repeated_passages(documents([])).count() == 0


@pytest.mark.parametrize("block", [1 << 17, 64])
def test_vector_links_equal_all_pairs(monkeypatch, spark, block):
    monkeypatch.setattr(vectors, "BLOCK_SIZE", block)
    pick = np.random.default_rng(0)
    centres = pick.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + pick.standard_normal(16) * (0.08 if i < 500 else 3)).astype(np.float32).tolist(), i % 2) for i in range(700)]
    rows += [(700 + k, rows[0][1], 0) for k in range(100)]
    # Vectors without a direction or label.
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [1.0, None], 0), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)
    good = rows[:800]
    matrix = np.array([r[1] for r in good], dtype=float)
    unit, label = matrix / np.linalg.norm(matrix, axis=1)[:, None], np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    expected = near.sum(axis=1)
    assert sum(found[i].n_links for i in range(800)) >= 0.99 * expected.sum()
    assert all(found[i].n_links <= expected[i] for i in range(800))
    group = _groups(800, list(zip(*np.nonzero(near))))
    assert np.mean([found[i].component_id == group[i] for i in range(800)]) > 0.99
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows[800:])
