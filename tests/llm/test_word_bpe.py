from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kasa.llm import word_bpe

VOCABULARY = word_bpe.default_vocabulary()
MERGER = word_bpe.WordMerger(VOCABULARY)
SPLIT = word_bpe.WordSplitter(list(MERGER.special))
PEER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE))


def peer_ids(text):
    return PEER.encode(text or "", add_special_tokens=False).ids


# The libraries know different versions of Unicode, so characters that are not yet assigned in Python's stay out.
ASSIGNED = st.characters(exclude_categories=["Cn", "Cs"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(ASSIGNED, max_size=60), st.text("aeinrstAT' <|>é́Σ1", max_size=200)))
def test_ids_equal_those_of_the_peer_library(text):
    assert MERGER.encode(SPLIT(text))[0].tolist() == peer_ids(text)


@pytest.mark.parametrize("table_words", [word_bpe.TABLE_WORDS, 3])
def test_odd_texts_and_their_pieces(documents, odd_rows, monkeypatch, table_words):
    monkeypatch.setattr(word_bpe, "TABLE_WORDS", table_words)
    rows = [*odd_rows, (9, "a<|endoftext|>B <|startoftext|>"), (10, "aaaa" * 5000 + " ΣΑΣ I'LL"), (11, "the the cat cat the")]
    got = word_bpe.decode(word_bpe.encode(documents(rows), VOCABULARY), VOCABULARY).collect()
    expected = [(i or 0, ids := peer_ids(text), PEER.decode(ids, skip_special_tokens=False)) for i, text in rows]
    assert sorted((row.doc_id or 0, row.ids, row.decoded) for row in got) == sorted(expected)


def test_no_documents(documents):
    assert word_bpe.encode(documents([]), VOCABULARY).count() == 0
