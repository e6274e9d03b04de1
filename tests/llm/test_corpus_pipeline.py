"""All stages together on a small table. Its credentials are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    common = "the of and to in a is that for it with as on was by be".split()
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("etaoinshrd") for _ in range(6)) for _ in range(n))
    texts = [prose(120) for _ in range(60)]
    item = prose(40)
    secret = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    texts += [texts[0], texts[1] + " one more", None, "too short", f"{prose(60)} {item} {prose(60)}", f'{prose(60)} token = "{secret}" {prose(60)}']
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows.append(rows[2])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
        assert docs.columns[:5] == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert left[0] == sorted([*range(62), 2, 64, 65])
    assert left[1] == [*range(60), 64, 65]
    assert left[2] == left[3] == [*range(60), 65]
    masked = spark.read.parquet(f"{tmp_path}/secret_scan").where("doc_id = 65").first()["text"]
    assert secret not in masked and "[secret]" in masked
    assert max(left[4].count(i) for i in left[4]) <= 2 and len(left[4]) > 61
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left[4])


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i1", "a b")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == [], name
