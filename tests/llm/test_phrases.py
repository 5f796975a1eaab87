from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kasa.llm import phrases


def plain_collocations(rows, least, per_language):
    """All phrases counted one by one."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *p), a in kept.items():
        inside = [b for (other, *q), b in kept.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in out.items() for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:per_language])
    )


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_plain_counts(spark, monkeypatch, shards):
    draw = random.Random(8)
    words = ["Of", "the", "sea", "a", "été", "x", "New", "York", "City", "b", "c"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("en", "?!."), (None, "new york city " * 40)]
    for _ in range(1200):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randrange(30)))
        rows.append((draw.choice(["en", "en", "fr", None, "und"]), text + draw.choice(["", "New York City", "sea of the x"])))
    monkeypatch.setattr(phrases, "SHARDS", shards)
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, key string, n int")
    got = sorted(map(tuple, phrases.collocations(frame).collect()))
    assert got == plain_collocations(rows, phrases.MIN_COUNT, phrases.PER_LANGUAGE)
    assert len(got) > 30


def test_shared_places_change_no_count(spark, monkeypatch):
    rows = [("en", f"w{i % 70} v{i % 7} u{i % 7} t") for i in range(2000)]
    monkeypatch.setattr(phrases, "PLACE_BITS", range(3, 4))
    got = sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()))
    assert got == plain_collocations(rows, phrases.MIN_COUNT, phrases.PER_LANGUAGE)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
