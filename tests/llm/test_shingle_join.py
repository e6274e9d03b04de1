"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import pytest

from depotflow.llm.shingle_join import hashed_sets, keep_one_of_each, linked_sets, similar_documents

SCHEMA = "doc_id long, text string, shingle string"


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def compared(rows, similar=lambda a, b: 100 * len(a & b) >= 75 * len(a | b)):
    sets = [shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and similar(a, sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), smallest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, loose = prose(60), prose(150)
    texts = [prose(rng.randrange(20, 200)) for _ in range(60)]
    texts += [passage + " " + prose(rng.randrange(5, 60)) for _ in range(60)]
    texts += [edited(loose, rng.randrange(0, 9), rng) for _ in range(120)]
    texts += [edited(t, rng.randrange(1, 4), rng) for t in texts[:40]] + texts[5:15]
    texts += [None, "", " \t\n ", "One", "one", "one two", "A b C d", "a B c D", "x " * 5000, "x " * 4999, "é ü q r s t u"]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)] + [(1, texts[0], "repeated")]


def test_groups_equal_those_of_all_pairs(spark, rows):
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "text_id"]
    assert sorted(tuple(r)[:3] for r in found.collect()) == compared(rows)


def test_families_larger_than_a_block_keep_their_links(spark, rows, tmp_path):
    hashed_sets(spark.createDataFrame(rows, SCHEMA), 5, 1.0).where("n_shingles > 0").dropDuplicates(["set_id"]).drop("text_id").write.parquet(f"{tmp_path}/sets")
    sets = spark.read.parquet(f"{tmp_path}/sets").drop("doc_id")

    def groups(block):
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for a, b in linked_sets(sets, 0.75, block).collect():
            parent[root(a)] = root(b)
        found = {}
        for x in list(parent):
            found.setdefault(root(x), set()).add(x)
        return sorted(map(sorted, found.values()))

    assert groups(3000) == groups(10**7) != []


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_null_ids_and_marks(spark, monkeypatch):
    from depotflow.llm import shingle_join

    text = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(None, text, ""), (None, text + " u", ""), (7, text + " v", ""), (8, "x y", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["component_id"] for r in similar_documents(docs).collect() if r["doc_id"] != 8} == {7}
    ids = spark.range(0, 5_000_000_000, 1_000_003).withColumnRenamed("id", "doc_id")
    wanted = ids.where("doc_id % 10 = 0")
    found = shingle_join._marked(ids, wanted)
    assert wanted.exceptAll(found).count() == 0 and found.count() < wanted.count() * 1.1


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one two three", ""), (None, "four five six", ""), (7, "seven eight nine", ""), (7, "ten eleven twelve", ""), (8, "ten eleven twelve", "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["text"] for r in kept) == sorted({text for _, text, _ in rows})
