from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from kasa.llm import maxent, perplexity, weak_labels


def _prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the of and a river stone walks under old bridge where people meet every morning".split()) + ("." if pick.random() < 0.1 else "") for _ in range(n))


# Made-up junk: words drowned in symbols.
def _junk(seed: int) -> str:
    return " ".join(f"{word}$$$ | %%%" for word in _prose(seed, 60).split())


@pytest.fixture(scope="module")
def mixed_quality(documents):
    return documents([(i, _junk(i) if i % 10 == 0 else _prose(i)) for i in range(300)])


def test_perplexity_bands_reject_noise_only(documents):
    pick = random.Random(2)
    # Made-up noise: words of random letters and signs.
    noise = lambda: " ".join("".join(pick.choice("qxzjvkwy#%&bfp+=") for _ in range(pick.randrange(2, 9))) for _ in range(120))
    mixed_quality = documents([(i, noise() if i % 10 == 0 else _prose(i)) for i in range(300)])
    inside = {r.doc_id: r.lower <= r.log_perplexity <= r.upper for r in perplexity.judge_texts(mixed_quality).collect()}
    assert [i for i in range(300) if inside[i] != (i % 10 != 0)] == []


def test_scrambled_words_of_another_script_are_rejected(documents):
    pick = random.Random(3)
    words = "река камень старый мост где люди каждое утро встречают друг друга идёт под небом тихо".split()

    def text(scrambled):
        chosen = [pick.choice(words) for _ in range(120)]
        return " ".join("".join(pick.sample(word, len(word))) if scrambled else word for word in chosen)

    judged = perplexity.judge_texts(documents([(i, text(i % 10 == 0)) for i in range(300)])).collect()
    assert [r.doc_id for r in judged if (r.lower <= r.log_perplexity <= r.upper) != (r.doc_id % 10 != 0)] == []


def test_signs_stay_odd_however_common_they_are(documents):
    # A third of the texts is made-up junk.
    judged = perplexity.judge_texts(documents([(i, _junk(i) if i % 3 == 0 else _prose(i)) for i in range(300)])).collect()
    assert all(r.log_perplexity > r.upper for r in judged if r.doc_id % 3 == 0)
    assert all(r.log_perplexity <= r.upper for r in judged if r.doc_id % 3)


def test_model_probabilities_sum_to_one(spark):
    pick = np.random.default_rng(0)
    contexts = pick.integers(-(2**63), 2**63, 500) >> 16 << 16
    grams = np.unique(contexts[pick.integers(0, 500, 5000)] | pick.integers(0, perplexity.SYMBOLS, 5000))
    asked = [int(grams[0]) >> 16 << 16, 5 << 16]
    every = np.concatenate([grams, *(context + np.arange(perplexity.SYMBOLS) for context in asked)])
    keys = np.unique(every)
    n = np.where(np.isin(keys, grams), pick.integers(1, 9, len(keys)), 0)
    found = perplexity.log_probabilities(spark.createDataFrame(pa.table({"gram": keys, "n": n}))).toArrow()
    log_prob = dict(zip(found.column("gram").to_pylist(), found.column("log_prob").to_pylist()))
    for context in asked:
        assert abs(sum(10 ** log_prob[context + symbol] for symbol in range(perplexity.SYMBOLS)) - 1) < 1e-6


def _perplexities(learned: list[str], texts: list[str]) -> list[float | None]:
    """Log10 perplexity under a modified Kneser-Ney model of order four, by plain counting."""
    runs = lambda text: [text[i : i + 4] for i in range(len(text) - 3)]
    counts = {4: Counter(run for text in learned for run in runs(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(run[1:] for run in counts[order + 1])
    discounts = {}
    for order, seen in counts.items():
        n = [max(1, list(seen.values()).count(k)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts[order] = [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

    @cache
    def probability(run: str) -> float:
        if not run:
            return 1 / 65536
        seen, discount = counts[len(run)], discounts[len(run)]
        after = [n for other, n in seen.items() if other[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        left = sum(discount[min(n, 3)] for n in after)
        return (seen[run] - discount[min(seen[run], 3)] + left * probability(run[1:])) / sum(after)

    return [-sum(math.log10(probability(run)) for run in runs(text)) / len(runs(text)) if runs(text) else None for text in texts]


@pytest.mark.parametrize("held", [0, 40, 1 << 20])
def test_every_character_counts_as_itself(documents, monkeypatch, held):
    # However few runs the workers hold, the rest must count the same.
    monkeypatch.setattr(perplexity, "FREQUENT_RUNS", held)
    # \uffee and \u4e2d: halfwidth and Chinese characters; capitals, digits and the Cyrillic letters stay apart.
    plain = ["the stone bridge", "THE STONE BRIDGE", "the Stone bridge 1789", "the stone bridge 2024", "река и мост", "рука и мост", "\uffee\uffee\u4e2d\uffee\uffee", "abc", ""]
    signs = "the | $$$ stOne | 17 %%% мост"
    texts = [*plain, signs]
    found = {r.doc_id: r.log_perplexity for r in perplexity.judge_texts(documents(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == [x if x is None else pytest.approx(x) for x in _perplexities(plain, texts)]


def test_classifier_learns_from_votes(mixed_quality):
    kept = {r.doc_id: r.kept for r in weak_labels.classify(mixed_quality).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in range(300))


def test_ordinary_words_that_repeat_themselves_are_dropped(documents):
    # Made-up texts: each bad one says the same few ordinary lines over and over.
    pick = random.Random(3)
    prose = lambda n: " ".join(f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}" for _ in range(n))
    rows = [(i, "\n".join([prose(12), prose(12)] * 6 if i % 10 == 0 else [prose(12) for _ in range(12)])) for i in range(600)]
    # Most texts are new to the scorer, so it cannot know them by their words.
    good = weak_labels.train(documents(rows), sample=200).good(weak_labels.Texts.of(pa.array([text for _, text in rows])))
    assert [i for i in range(600) if (good[i] >= weak_labels.MIN_SCORE) != (i % 10 != 0)] == []


def test_a_repeated_id_does_not_crowd_out_other_texts(documents):
    rows = [(i, _junk(i) if i % 10 == 0 else _prose(i)) for i in range(300)]
    table = documents(rows + [(7, _prose(k)) for k in range(600)])
    scorer = weak_labels.train(table, sample=300)
    texts = weak_labels.Texts.of(pa.array([text for _, text in rows]))
    assert [good >= weak_labels.MIN_SCORE for good in scorer.good(texts)] == [i % 10 != 0 for i in range(300)]


def test_language_model_beats_unigrams_on_held_out_texts(documents):
    # Every word follows from the one before it, which single-word counts cannot know.
    chain = ["alpha", "bravoing", "charlieed", "deltaous", "echoly"]
    rows = [(i, " ".join(chain[(i + k) % 5] for k in range(100))) for i in range(400)]
    found = maxent.score_texts(documents(rows)).where("held_out").collect()
    assert found and all(r.score > r.base_score + 10 for r in found)


def test_unigram_scores_equal_plain_counts(documents, odd_rows):
    rows = [(i if i is not None else None, t) for i, t in odd_rows]
    held = {r.doc_id: r.held_out for r in documents(rows).select("doc_id", maxent.held_out("doc_id").alias("held_out")).collect()}
    counts: dict = {}
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    for i, words in tokens:
        for word in [] if held[i] else words:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    base = math.log10(total + 0.1 * (len(counts) + 1))
    expected = sorted((i or 0, len(w), sum(x in counts for x in w), round(sum(math.log10(counts.get(x, 0) + 0.1) - base for x in w), 3)) for i, w in tokens)
    found = maxent.score_texts(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == expected


def test_the_end_of_long_texts_counts_as_often_as_it_was_seen(documents, monkeypatch):
    # With few frequent words, the end is rarer than all of them.
    monkeypatch.setattr(maxent, "FREQUENT_WORDS", 3)
    texts = {i: " ".join(f"w{(i + k) % 9}" for k in range(300)) for i in range(20)}
    rows = maxent.score_texts(documents(list(texts.items()))).collect()
    training = [t for r in rows if not r.held_out for t in [*texts[r.doc_id].split(), None]]
    below = len(training) + 0.1 * (len(set(training)) + 1)
    for row in rows:
        expected = sum(math.log10((training.count(t) + 0.1) / below) for t in [*texts[row.doc_id].split(), None])
        assert row.base_score == pytest.approx(expected) and row.n_known == 301


@pytest.mark.parametrize("judge", [perplexity.judge_texts, weak_labels.classify, maxent.score_texts])
def test_odd_and_empty_tables(documents, odd_rows, judge):
    assert judge(documents(odd_rows)).count() == len(odd_rows)
    assert judge(documents([])).count() == 0
    assert judge(documents([(1, None), (2, "")])).count() == 2
