"""Streams with restarts and replays, and batch merges, on small rows built here."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from depotflow.plans import incremental, register
from depotflow.plans.staging import stage_clients
from depotflow.streaming.observations import (
    current_values,
    quarantined,
    start_late_quarantine,
    start_observation_upsert,
    yearly_totals,
)
from depotflow.streaming.workbooks import ingested_tasks, start_workbook_ingest

OBS = "obs_id bigint, var_id string, dor_id bigint, obs_date timestamp_ntz, operiod string, fact double, received_at timestamp_ntz"


def day(n):
    return dt.datetime(2000, 1, 1) + dt.timedelta(days=n)


def land(spark, folder, name, rows, schema=OBS, stamp=0):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_{name}")
    part = [f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet")][0]
    os.link(f"{folder}/_{name}/{part}", f"{folder}/{name}.parquet")
    t = time.time() - 1000 + stamp
    os.utime(f"{folder}/{name}.parquet", (t, t))


def test_upsert_survives_restart_and_late_corrections(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    land(spark, feed, "a", [(1, "4110", 1, day(0), "H", 1.0, day(1)), (2, "4110 ", 1, day(0), "H", 2.0, day(2))], stamp=1)
    start_observation_upsert(spark, feed, table, ckpt)
    # a correction of the first measurement arrives late, with a null value, then a NaN elsewhere
    land(spark, feed, "b", [(3, "4110", 1, day(0), "H", None, day(900)), (4, "17050", None, None, None,
                                                                           float("nan"), day(901))], stamp=2)
    start_observation_upsert(spark, feed, table, ckpt)
    start_observation_upsert(spark, feed, table, ckpt)
    got = sorted((r.var_key, r.obs_id, r.fact) for r in current_values(spark, table).collect())
    assert got == [("17050", 4, None), ("4110", 3, None)]


def test_late_rows_quarantined_across_batches(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    land(spark, feed, "a", [(1, "1", 1, day(1000), "P", 1.0, day(1000)), (2, "1", 1, day(10), "P", 1.0, day(1001)),
                            (3, "1", 1, None, "P", 1.0, day(1002))], stamp=1)
    start_late_quarantine(spark, feed, out, ckpt)
    land(spark, feed, "b", [(4, "1", 1, day(700), "P", 1.0, day(1003)), (5, "1", 1, day(600), "P", 1.0, day(1004))],
         stamp=2)
    start_late_quarantine(spark, feed, out, ckpt)
    got = {r.obs_id: r.watermark for r in quarantined(spark, out).collect()}
    assert got == {2: day(1000 - 365), 5: day(1000 - 365)}
    on_time = sorted(r.obs_id for r in spark.read.parquet(f"{out}/on_time").collect())
    assert on_time == [1, 3, 4]


def test_files_that_arrive_together_are_one_batch(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    # the older file has the larger ids
    land(spark, feed, "a", [(3, "1", 1, day(1000), "P", 1.0, day(1000)), (4, "1", 1, day(10), "P", 1.0, day(1001))], stamp=1)
    land(spark, feed, "b", [(1, "1", 1, day(500), "P", 1.0, day(998)), (2, "1", 1, day(20), "P", 1.0, day(999))], stamp=2)
    start_late_quarantine(spark, feed, out, ckpt, files_per_batch=None)
    land(spark, feed, "c", [(5, "1", 1, day(600), "P", 1.0, day(1002))], stamp=3)
    start_late_quarantine(spark, feed, out, ckpt, files_per_batch=None)
    got = {r.obs_id: r.watermark for r in quarantined(spark, out).collect()}
    assert got == {2: day(500 - 365), 4: day(1000 - 365), 5: day(1000 - 365)}


WB = ("sheet_id bigint, workbook string, sheet_pos int, sheet_name string, headers array<string>, "
      "received_at timestamp_ntz, row_id bigint, row_no int, cells array<string>")
HEADERS = ["Мастер", "ВИН", "Операция", "кол-часов", "Цена ремонта", "Год", "Производитель", "Модель"]


def test_workbook_appended_once(spark, tmp_path):
    feed, table, ckpt = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    os.makedirs(feed)
    # made-up workbook rows
    w1 = [(1, "w1.xlsx", 0, "01.03.2024", HEADERS, day(0), 1, 1, ["Зуев", "A", "oil", "1", "100 р.", "2015", "Alfa", "X1"])]
    w2 = [(2, "w2.xlsx", 0, "02.03.2024", HEADERS[:4], day(1), 2, 1, ["Лапин", "B", "brakes"])]
    land(spark, feed, "w1", w1, WB, stamp=1)
    start_workbook_ingest(spark, feed, table, ckpt)
    land(spark, feed, "w2", w2, WB, stamp=2)
    land(spark, feed, "w1-again", w1, WB, stamp=3)
    start_workbook_ingest(spark, feed, table, ckpt)
    got = sorted((r.row_id, r.workbook, r.price_of_repair, r.number_of_hours) for r in ingested_tasks(spark, table).collect())
    assert got == [(1, "w1.xlsx", 100, "1"), (2, "w2.xlsx", None, None)]


def register_lines(spark):
    texts = [
        f"{'Орлов Иван Петрович':<34}{'0100000001':<10}{'000011':<6}  {'AAA':<17}",
        f"{'Белова Анна':<34}{'0100000002':<10}{'000022':<6}  {'BBB':<17}",
        f"{'Орлов Иван Петрович':<34}{'0100000001':<10}{'000077':<6}  {'CCC':<17}",
        f"{'Один Два Три Четыре':<34}{'0100000003':<10}{'000033':<6}  {'DDD':<17}",
        f"{'Орлов Иван Петрович':<34}{'0100000001':<10}{'000011':<6}  {'AAA':<17}",
    ]
    # made-up register lines
    return spark.createDataFrame([(i + 1, "r.txt", t) for i, t in enumerate(texts)],
                                 "line_id bigint, file_name string, line string")


def test_client_batches_keep_ids_and_replays_add_nothing(spark):
    lines = register_lines(spark)
    dim = incremental.empty_client_dim(spark)
    dim, q1 = incremental.merge_client_batch(dim, lines.filter("line_id <= 2"))
    dim, _ = incremental.merge_client_batch(dim, lines.filter("line_id <= 2"))
    dim, q2 = incremental.merge_client_batch(dim, lines.filter("line_id > 2"))
    got = sorted((r.id, r.passport, r.license) for r in dim.collect())
    assert got == [(1, "0100000001", "000011"), (2, "0100000002", "000022"), (3, "0100000001", "000077")]
    assert q1.count() == 0 and [r.line_id for r in q2.collect()] == [4]


def test_history_merge_equals_one_pass(spark):
    staged = stage_clients(register_lines(spark))
    whole = sorted(tuple(r) for r in register.client_history_scd2(staged).collect())
    empty = spark.createDataFrame([], "passport string, license string, valid_from_line bigint, "
                                      "valid_to_line bigint, is_current boolean")
    step = register.merge_client_history(empty, staged.filter("line_id <= 2"))
    step = register.merge_client_history(step, staged.filter("line_id > 2"))
    assert sorted(tuple(r) for r in step.collect()) == whole
    assert ("0100000001", "000011", 5, None, True) in whole
    assert ("0100000001", "000077", 3, 5, False) in whole


def test_history_replayed_by_files_equals_one_pass(spark, tmp_path):
    files = {1: "r1.txt", 2: "r1.txt", 3: "r2.txt", 4: "r3.txt", 5: "r3.txt"}
    lines = register_lines(spark).withColumn(
        "file_name", F.element_at(F.create_map(*[F.lit(x) for kv in files.items() for x in kv]), F.col("line_id")))
    assert incremental.file_runs(lines, 2) == [(None, 3), (3, None)]
    assert incremental.file_runs(lines, 3) == [(None, 2), (2, 3), (3, None)]
    whole = sorted(tuple(r) for r in register.client_history_scd2(stage_clients(lines)).collect())
    for runs in (1, 2, 3):
        got = incremental.replay_client_history(spark, lines, str(tmp_path / f"runs{runs}"), runs)
        assert sorted(tuple(r) for r in got.collect()) == whole


def test_a_later_run_takes_only_new_workbooks(spark, tmp_path):
    # made-up workbooks, the third of which arrives after the first run
    sheets = spark.createDataFrame([(i, f"w{i}.xlsx", 0, f"0{i}.03.2024", HEADERS, day(i)) for i in (1, 2, 3)],
                                   "sheet_id bigint, workbook string, sheet_pos int, sheet_name string, headers array<string>, received_at timestamp_ntz")
    rows = spark.createDataFrame([(i, i, 1, ["Зуев", "AAA", operation]) for i, operation in enumerate(["oil", "brakes", "oil"], 1)]
                                 + [(4, 3, 2, ["Зуев", "AAA", "belt"])], "row_id bigint, sheet_id bigint, row_no int, cells array<string>")
    staff = spark.createDataFrame([(7, "Зуев")], "emp_num bigint, last_name string")
    lines, work = register_lines(spark), str(tmp_path)
    first = incremental.replay_workbooks(spark, sheets.filter("sheet_id < 3"), rows, staff, lines, work)
    assert sorted((r["id"], r["name"]) for r in first["dim_operation"].collect()) == [(1, "oil"), (2, "brakes")]
    done = spark.read.parquet(f"{work}/processed").agg(F.max("batch")).first()[0]
    for _ in range(2):  # the second time nothing is new
        later = incremental.replay_workbooks(spark, sheets, rows, staff, lines, work)
        assert sorted((r["id"], r["name"]) for r in later["dim_operation"].collect()) == [(1, "oil"), (2, "brakes"), (3, "belt")]
        assert sorted((r["row_id"], r["operation_id"]) for r in later["fact_order"].dropDuplicates().collect()) == [(1, 1), (2, 2), (3, 1), (4, 3)]
        log = spark.read.parquet(f"{work}/processed").filter(F.col("batch") > done).collect()
        assert [r["workbook"] for r in log] == ["w3.xlsx"]


def test_a_later_run_takes_only_new_register_lines(spark, tmp_path):
    lines = register_lines(spark)
    for upto in (2, 5, 5):
        dim = incremental.replay_register(spark, lines.filter(f"line_id <= {upto}"), f"{tmp_path}/clients")
        history = incremental.replay_client_history(spark, lines.filter(f"line_id <= {upto}"), f"{tmp_path}/history")
    assert sorted((r["id"], r["license"]) for r in dim.collect()) == [(1, "000011"), (2, "000022"), (3, "000077")]
    assert sorted(map(tuple, history.collect())) == sorted(map(tuple, register.client_history_scd2(stage_clients(lines)).collect()))


def test_a_later_sheet_of_a_known_workbook_is_taken(spark, tmp_path):
    # made-up sheets, the second of which arrives later under the same workbook name
    sheets = spark.createDataFrame([(i, "w.xlsx", i, f"0{i}.03.2024", HEADERS, day(i)) for i in (1, 2)],
                                   "sheet_id bigint, workbook string, sheet_pos int, sheet_name string, headers array<string>, received_at timestamp_ntz")
    rows = spark.createDataFrame([(1, 1, 1, ["Зуев", "AAA", "oil"]), (2, 2, 1, ["Зуев", "AAA", "belt"])],
                                 "row_id bigint, sheet_id bigint, row_no int, cells array<string>")
    staff = spark.createDataFrame([(7, "Зуев")], "emp_num bigint, last_name string")
    incremental.replay_workbooks(spark, sheets.filter("sheet_id = 1"), rows, staff, register_lines(spark), str(tmp_path))
    for _ in range(2):
        out = incremental.replay_workbooks(spark, sheets, rows, staff, register_lines(spark), str(tmp_path))
        assert sorted((r["id"], r["name"]) for r in out["dim_operation"].collect()) == [(1, "oil"), (2, "belt")]
        assert sorted((r["row_id"], r["operation_id"]) for r in out["fact_order"].dropDuplicates().collect()) == [(1, 1), (2, 2)]


def test_feeds_without_late_rows_or_files_give_empty_tables(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    assert quarantined(spark, out).count() == 0 and current_values(spark, out).count() == 0 and yearly_totals(spark, out).count() == 0
    land(spark, feed, "a", [(1, "1", 1, day(10), "P", 1.0, day(10)), (2, "1", 1, day(11), "P", 1.0, day(11))], stamp=1)
    start_late_quarantine(spark, feed, out, str(tmp_path / "ckpt"))
    assert quarantined(spark, out).count() == 0 and spark.read.parquet(f"{out}/on_time").count() == 2
