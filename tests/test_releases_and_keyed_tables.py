"""Releases that readers see whole, tables kept by key, lookups computed once, and numbered lines of large files."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotflow.operators import stored
from depotflow.plans import indicators, jobs, warehouse_sql
from depotflow.plans.staging import stage_register_text
from depotflow.sinks import KeyedTable, Release, compare_tables, publish_tables, read_release
from depotflow.sinks.keyed_table import MOST_CHANGES
from tests.compare import data_root, duck_rows


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def test_a_run_that_stops_half_way_leaves_the_release_before(spark, tmp_path):
    root = str(tmp_path)
    publish_tables(spark, {"a": numbers(spark, 1), "b": numbers(spark, 1)}, root)
    broken = numbers(spark, 2).select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"a": numbers(spark, 2), "b": broken}, root)
    assert {name: [r.n for r in table.collect()] for name, table in read_release(spark, root).items()} == {"a": [1], "b": [1]}
    assert publish_tables(spark, {"a": numbers(spark, 3, 3), "b": numbers(spark)}, root).collect() == [("a", 2), ("b", 0)]
    assert sorted(r.n for r in read_release(spark, root)["a"].collect()) == [3, 3]
    assert [r.n for r in read_release(spark, root, 1)["a"].collect()] == [1]
    with pytest.raises(FileNotFoundError):
        read_release(spark, root, 7)
    with pytest.raises(FileNotFoundError):
        read_release(spark, f"{root}/none")


def test_tables_of_a_release_are_built_from_those_before(spark, tmp_path):
    release = Release(spark, str(tmp_path))
    first = release.write("first", numbers(spark, 1, 2))
    second = release.write("second", first.filter("n > 1"))
    assert all(f"{release.folder}/second" in name for name in second.inputFiles())
    with pytest.raises(FileNotFoundError):
        read_release(spark, str(tmp_path))
    assert release.publish() == 1 and sorted(read_release(spark, str(tmp_path))) == ["first", "second"]


def test_row_changes_count_repeats_and_nulls(spark):
    schema = "id long, `the name` string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], schema)
    after = spark.createDataFrame([(1, "a"), (None, None), (None, None), (None, None), (2, "B")], schema)
    assert tuple(compare_tables(before, after).first()) == (4, 5, 3, 2)
    assert tuple(compare_tables(before.limit(0), before.limit(0)).first()) == (0, 0, 0, 0)


def test_warehouse_releases_differ_as_their_tables_do(spark):
    root = data_root("sf0.001")
    old = "(SELECT * FROM task_sheets WHERE received_at < (SELECT date_trunc('month', max(received_at)) FROM task_sheets))"
    found = {r.table_name: tuple(r)[1:] for r in jobs.warehouse_release_changes_job(spark, root).collect()}
    for name, (before, after, added, removed) in found.items():
        sql = getattr(warehouse_sql, f"{name.upper()}_SQL")
        tables = [Counter(duck_rows(root, text)) for text in (sql.replace("task_sheets", old), sql)]
        assert (before, after) == tuple(table.total() for table in tables), name
        assert added == (tables[1] - tables[0]).total() and removed == (tables[0] - tables[1]).total(), name
    assert len(found) == 7


def latest(rows):
    return rows.groupBy("key").agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))


def test_batches_touch_only_their_buckets_and_replays_change_nothing(spark, tmp_path):
    schema = "key string, value string, version long"
    table = KeyedTable(spark, str(tmp_path), ["key"], latest, schema, buckets=4)
    assert table.read().count() == 0
    rng, expected, version = random.Random(1), {}, 0
    for batch in range(2 * MOST_CHANGES + 3):
        rows = []
        for _ in range(400 if not batch else rng.randint(0, 6)):
            version += 1
            rows.append((rng.choice([None, *map(str, range(300))]), f"v{version}", version))
        before = table.parts()
        for _ in range(2 if batch % 5 == 1 else 1):  # some batches come again, to a table opened anew
            if batch % 5 == 1:
                table = KeyedTable(spark, str(tmp_path), ["key"], latest, schema, buckets=4)
            table.merge(spark.createDataFrame(rows, schema), batch)
        expected |= {key: value for key, value, _ in rows}
        after = KeyedTable(spark, str(tmp_path), ["key"], latest, schema, buckets=4).parts()
        touched = {bucket for bucket in after if after[bucket] != before.get(bucket)}
        assert len(touched) <= len(rows) and all(len(parts) <= 1 + MOST_CHANGES for parts in after.values())
        if batch % 6 == 0:
            assert {r.key: r.value for r in table.read().collect()} == expected
    assert {r.key: r.value for r in table.read().collect()} == expected


def test_each_bucket_is_written_by_a_task_of_its_own(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], latest, "key string, value string, version long", buckets=12)
    table.merge(spark.range(600).selectExpr("string(id) AS key", "'v' AS value", "id AS version"), 0)
    files = list(tmp_path.glob("parts/*/bucket=*/part-*.parquet"))
    assert len({file.parent.name for file in files}) == len({file.name.split("-")[1] for file in files}) == len(files) == 12


def test_late_rows_do_not_replace_newer_measurements(spark, tmp_path):
    day = dt.datetime(2003, 1, 31)
    schema = "obs_id long, var_id string, dor_id long, obs_date timestamp_ntz, operiod string, fact double, received_at timestamp_ntz"
    table = indicators.current_values_table(spark, str(tmp_path), count_versions=True)
    for batch, rows in enumerate([[(5, "7", 1, day, "H", 5.0, day)], [(3, " 7", 1, day, "H", 3.0, day), (6, "7", None, None, None, None, day)]]):
        table.merge(indicators.observation_versions(spark.createDataFrame(rows, schema)), batch)
    assert sorted((r.obs_id, r.fact, r.versions) for r in table.read().collect()) == [(5, 5.0, 2), (6, None, 1)]


def test_a_stored_lookup_is_computed_once(spark, tmp_path):
    numbers(spark, *range(50)).write.parquet(str(tmp_path / "source"))
    group = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("lookup", "lookup")
    try:
        lookup = stored(spark.read.schema("n long").parquet(str(tmp_path / "source")).filter("n % 2 = 0"))
        assert len(group("lookup")) == 1
        joined = numbers(spark, 1, 2, 3, 4).join(lookup, "n")
        assert sorted(r.n for r in joined.collect()) == [2, 4]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not any("source" in name for name in joined.inputFiles())
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_a_register_file_is_staged_with_its_line_numbers(spark, tmp_path):
    # made-up register lines
    line = f"{'Орлов Иван Петрович':<34}{'0100000001':<10}{'000011':<6}  {'AAA':<17}"
    (tmp_path / "register.txt").write_text(f"FULL_CLIENT_NAME\n{line}\n\nshort\n", encoding="utf-8")
    found = stage_register_text(spark, str(tmp_path / "register.txt"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        (2, "Орлов Иван Петрович", "0100000001", "000011", "AAA"), (3, "", "", "", ""), (4, "short", "", "", "")]
