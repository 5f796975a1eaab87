from __future__ import annotations

from kasa.llm import mixing


def _targets(sizes):
    """Share out all words by weight, then hand out again what goes over a source's limit."""
    names = sorted((n for n in sizes if n is not None)) + ([None] if None in sizes else [])
    weight, full = {n: i % 3 + 1 for i, n in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full) or 1
        found = {n: 3.0 * sizes[n] if n in full else rest * weight[n] / open_weight for n in names}
        over = {n for n in names if found[n] > 3 * sizes[n]} - full
        if not over:
            return found
        full |= over


def test_targets_and_takings(spark):
    rows = [(s * 1000 + i, f"s{s}" if s else None, "w " * (s * s * 3 + i % 5)) for s in range(7) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    runs = [mixing.mix(mixing.with_draws(documents)).collect() for _ in range(2)]
    assert sorted(map(repr, runs[0])) == sorted(map(repr, runs[1]))
    sizes, taken, target = {}, {}, {}
    for r in runs[0]:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    for source, expected in _targets(sizes).items():
        assert abs(target[source] - expected) < 1e-6 * max(1, expected)
        assert abs(taken[source] - expected) <= 120


def test_odd_rows_keep_their_columns(documents, odd_rows):
    table = documents(odd_rows)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() > 0
    assert mixing.mixed_documents(documents([])).count() == 0
    assert mixing.mixed_documents(documents([(1, None), (2, "")])).count() == 0


def test_only_spark_functions_run(documents, odd_rows):
    plan = mixing.mixed_documents(documents(odd_rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
