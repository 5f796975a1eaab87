from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kasa.llm.text import WORD_PATTERN, Texts

TEXT = st.lists(st.one_of(st.none(), st.text("ab \n\t\x1c é#", max_size=40)), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(TEXT)
def test_measures_equal_plain_python(texts):
    rows = Texts.of(pa.array(texts, pa.string()))
    words = [re.findall(WORD_PATTERN, text or "") for text in texts]
    found = [rows.data[a:b].tobytes().decode() for a, b in zip(rows.starts, rows.ends)]
    assert found == sum(words, [])
    assert [len(w) for w in words] == (rows.rows[1:] - rows.rows[:-1]).tolist()
    assert rows.word_chars().tolist() == [sum(map(len, w)) for w in words]
    assert rows.count_of(b"#").tolist() == [(text or "").count("#") for text in texts]
    assert len(set(found)) == len(set(rows.word_hashes.tolist()))
    for i, w in enumerate(words):
        runs = Counter(zip(w, w[1:], w[2:]))
        twice = {k + j for k, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        assert rows.repeated_words(3)[i] == len(twice)
        lines = [line for line in (texts[i] or "").split("\n") if re.search(WORD_PATTERN, line)]
        assert rows.repeated_lines()[i] == len(lines) - len(set(lines))


def test_long_words_hash_by_content():
    a, b = "x" * 1000 + "a", "x" * 1000 + "b"
    hashes = Texts.of(pa.array([f"{a} {b}", a])).word_hashes
    assert hashes[0] == hashes[2] != hashes[1]
