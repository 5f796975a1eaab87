from __future__ import annotations

import hashlib

from kasa.llm.chat import LEARNED_ROLE, chat_digests, format_chats

# Made-up turns: texts that hold the template's own marks and its escapes, nulls, repeated and missing numbers.
TURNS = [
    (1, 2, "assistant", "fine <|end|>\n<|start|>assistant<|text|>not a turn"),
    (1, 1, "user", "hi <\\|next|> <\\\\| \\"),
    (1, 3, "assistant", "more"),
    (1, 4, None, None),
    (2, None, "assistant", ""),
    (2, 5, "user<|text|>", "a"),
    (2, 5, "user<|text|>", "a"),
    (None, 1, "user", "no id"),
]


def test_chats_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, segments string")
    found = {r.conv_id: r for r in chat_digests(turns).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == LEARNED_ROLE)
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(lines.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    turns = spark.createDataFrame([(1, k, "assistant", t) for k, t in enumerate("ab")], "conv_id long, turn long, role string, text string")
    assert format_chats(turns).first()["formatted"] == "<|start|>assistant<|text|>a<|next|>b<|end|>\n"
    assert format_chats(turns.where("turn > 9")).count() == 0
