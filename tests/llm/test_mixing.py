"""Mixes against a plain water-filling."""

import random

import pytest

from depotflow.llm.mixing import mix_sources, take_mix

SCHEMA = "doc_id long, text string, source string, size string"


def filled(sizes, weights, total, limit):
    """Targets of sources by clamping and sharing out again until none is above its limit."""
    target, open_ = {}, set(sizes)
    while open_:
        left, weight = total - sum(target.values()), sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / weight > limit * sizes[s] + 1e-9}
        if not above:
            return target | {s: left * weights[s] / weight for s in open_}
        target |= {s: limit * sizes[s] for s in above}
        open_ -= above
    return target


@pytest.mark.parametrize("weights", [(3, 1, 2), (1, 1), (1, 30, 5, 2)])
def test_targets_and_taken_words(spark, weights):
    rng = random.Random(1)
    sources = [None, "a", "B", "ä", "b", "c", "", "hot"]
    rows = [(i, " ".join(["w\u00a0x"] * rng.randrange(0, 80)), rng.choice(sources) if i % 3 else "hot", "clash") for i in range(3000)]
    rows += [(3000, None, "only nulls", ""), (3001, "", "a", ""), (3002, " \t one\n", "c", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mix_sources(docs, weights).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(3003))
    words = lambda text: len((text or "").replace("\u00a0", "_").split())
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + words(text)
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = filled(sizes, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]} and own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["size"] * r["copies"] for r in own) - targets[source]) <= 40
        assert max(r["copies"] for r in own) <= 2
    assert sorted((r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(2), weights).collect()) == sorted((r["doc_id"], r["copies"]) for r in found)
    assert take_mix(docs, weights=weights).count() == sum(r["copies"] for r in found)


def test_empty_table_and_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r["copies"] for r in mix_sources(spark.createDataFrame([(1, None, "a", "")], SCHEMA)).collect()] == [0]


def test_empty_texts_are_not_taken_too_often(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else "a b", "small" if i < 50 else "large", "") for i in range(500)], SCHEMA)
    mixed = mix_sources(docs, (1, 1000)).collect()
    assert {r["copies"] for r in mixed if r["source"] == "small"} == {2}
