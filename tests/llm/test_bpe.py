from __future__ import annotations

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kasa.llm import bpe

RANKS = bpe.default_ranks()
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PEER = tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("aeinrst ", max_size=200)), max_size=5))
def test_ids_equal_those_of_the_peer_library(texts):
    ids, bounds = bpe.TextEncoder(RANKS).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [PEER.encode_ordinary(t) for t in texts]


def test_words_are_forgotten_and_learned_again(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KNOWN_WORDS", 2)
    encoder = bpe.TextEncoder(RANKS)
    for text in ("the cat sat", "on the mat", "the cat <|endoftext|>"):
        assert encoder.encode([text])[0].tolist() == PEER.encode_ordinary(text)


def test_odd_texts_come_back(documents, odd_rows):
    rows = bpe.decode(bpe.encode(documents(odd_rows), RANKS), RANKS).collect()
    assert sorted(((r.doc_id or 0), bytes(r.decoded).decode()) for r in rows) == sorted((i or 0, t or "") for i, t in odd_rows)
    assert bpe.encode(documents([]), RANKS).count() == 0
