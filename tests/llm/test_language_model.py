"""Scores against a model counted in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from depotflow.llm.language_model import score_documents

SCHEMA = "doc_id long, text string, score string"


def expected(texts):
    split = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    words = Counter(w for x in split for w in x)
    pairs = Counter(p for x in split for p in zip(x, x[1:]))
    scores = []
    for x in split:
        own, total = Counter(zip(x, x[1:])), 0.0
        for before, word in zip([None, *x], x):
            others = pairs[before, word] - own[before, word]
            total += math.log(others / words[before] if others else 0.4 * words[word] / words.total())
        scores.append(total / len(x) if x else None)
    return [len(x) for x in split], scores


@pytest.mark.parametrize("frequent", [3, 60, 250_000])
def test_scores_equal_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr("depotflow.llm.language_model.FREQUENT_WORDS", frequent)
    monkeypatch.setattr("depotflow.llm.language_model.PARTITION_BYTES", 2000)
    rng = random.Random(6)
    vocabulary = ["the", "The", "é", "x,"] * 20 + [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(0, 80))) for _ in range(150)]
    texts += [None, "", " \n", "one", "the " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[0]])], SCHEMA).repartition(4)
    found = {r["doc_id"]: r for r in score_documents(docs).collect()}
    counts, scores = expected([*texts, texts[0]])
    assert [found[i]["n_words"] for i in range(len(counts))] == counts
    for i, score in enumerate(scores):
        assert found[i]["score"] == (score and pytest.approx(score, rel=1e-4)), i
    assert score_documents(docs.limit(0)).collect() == []


def test_repeated_rows_have_equal_scores(spark):
    rows = [(1, "a b c", ""), (1, "a b c", ""), (2, "b c d", "")]
    scores = [r["score"] for r in score_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r["doc_id"] == 1]
    assert len(scores) == 2 and scores[0] == scores[1]


def test_no_pair_gathers_a_row_of_every_text(spark, monkeypatch):
    moved, frame = [], type(spark.range(0))
    whole = frame.repartition
    docs = spark.createDataFrame([(i, f"of the w{i}", "") for i in range(300)], SCHEMA).coalesce(4)
    monkeypatch.setattr(frame, "repartition", lambda self, *to: moved.append(self) or whole(self, *to))
    assert score_documents(docs).count() == 300
    assert max(r["count"] for r in moved[-1].groupBy("gram").count().collect()) < 10
