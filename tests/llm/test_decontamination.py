"""Benchmark words against a search by strings."""

import random
import re

from depotflow.llm.decontamination import cut_benchmark_words, drop_contaminated, mark_benchmark_words

SCHEMA = "doc_id long, text string, spans string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        length = min(10, len(own))
        windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if length and tuple(words[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(name)
    return len(words), hit, sorted(x for x in found if x is not None)


def test_marks_equal_a_plain_search(spark):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice(["Ab", "é", "cd", "E1", "_f"]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(f"i{i}", prose(rng.choice([3, 9, 10, 11, 30]))) for i in range(30)] + [("i0", prose(12)), (None, prose(15)), ("e", ""), ("n", None)]
    texts = []
    for _ in range(300):
        parts = [prose(rng.randrange(0, 40)), (rng.choice(items)[1] or "")[rng.randrange(0, 9) :], prose(rng.randrange(0, 9)), rng.choice(items)[1] or ""]
        texts.append("".join(parts[: rng.randrange(1, 5)]).upper())
    texts += [None, "", "...", texts[0], prose(50_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted = {i: expected(t, items) for i, t in enumerate(texts)}
    for limit in (100_000, 90):  # one broadcast, and several
        found = {r["doc_id"]: r for r in mark_benchmark_words(docs, benchmark, broadcast_windows=limit).drop("text").collect()}
        assert len(found) == len(texts)
        for i, (n_words, hit, names) in wanted.items():
            assert (found[i]["n_words"], found[i]["items"]) == (n_words, names)
            assert {x for s in found[i]["spans"] for x in range(s["first"], s["last"])} == hit
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [i for i, w in wanted.items() if not w[1]]
    for row in cut_benchmark_words(docs, benchmark).collect():
        n_words, hit, _ = wanted[row["doc_id"]]
        assert len(split(row["text"])) == n_words - len(hit) or hit  # words next to a cut may join
        assert row["spans"] == "clash" and (hit or row["text"] == texts[row["doc_id"]])
    assert mark_benchmark_words(docs.limit(0), benchmark.limit(0)).collect() == []
