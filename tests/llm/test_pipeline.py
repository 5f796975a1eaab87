"""All stages of the corpus pipeline over a small made-up folder, with null, empty and repeated texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_runs_and_tokens_follow_the_texts(spark, scratch):
    draw = random.Random(3)
    letters = ["tion", "er", "an", "the", "st", "en", "of", "re"]
    words = ["".join(draw.choices(letters, k=draw.randrange(1, 4))) for _ in range(400)]
    text = lambda n: ". ".join(" ".join(draw.choices(words, k=9)).capitalize() for _ in range(n // 9)) + "."
    shared = text(90)
    rows = [(i, text(150), "en", f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, f"{text(90)} {shared} {text(90)}", "en", "s1") for i in range(4)]
    rows += [(300 + i, rows[0][1], "en", "s0") for i in range(3)] + [(400, None, "en", "s0"), (401, "", None, None), (402, " \n", "en", "s1")]
    full = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
    spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(scratch / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(scratch)).collect()
    assert len([row for row in out if row.doc_id < 120]) > 60
    # Copies of the first document are gone, and the shared passage stays in one document.
    assert not {300, 301, 302} & {row.doc_id for row in out}
    sizes = {row.doc_id: row.n_tokens for row in out}
    assert all(row.n_tokens == len(row.ids) for row in out)
    shorter = [sizes[i] for i in range(201, 204) if i in sizes]
    assert all(n < 0.8 * sizes[200] for n in shorter) if 200 in sizes else len(shorter) < 4
