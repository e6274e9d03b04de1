"""Sources and sinks: exact round trips through files written to a fresh folder."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from depotflow.plans.exports import export_csv, export_partitioned
from depotflow.plans.observations import load_period_dictionary
from depotflow.sinks import write_partitioned

OBS = "obs_id bigint, var_id string, dor_id bigint, obs_date timestamp_ntz, operiod string, fact double, received_at timestamp_ntz"


def rows_equal(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return sorted(map(norm, a)) == sorted(map(norm, b))


def test_csv_keeps_every_value(spark, tmp_path):
    t = dt.datetime(2001, 2, 3, 4, 5, 6, 789012)
    # made-up values covering quoting, white space, empty text, null, NaN and microseconds
    rows = [(1, " 4110\t", 1, t, "H", 1.5, t), (2, "", None, None, None, float("nan"), t),
            (3, None, -5, t, ' "P", ', -0.0, t), (4, "a\nb,\xa0c", 17, t, "h", 1e-300, t)]
    df = spark.createDataFrame(rows, OBS)
    back = export_csv(spark, df, str(tmp_path / "csv"))
    assert rows_equal(back.collect(), df.collect())
    text = "".join(open(os.path.join(tmp_path / "csv", f), encoding="utf-8").read()
                   for f in os.listdir(tmp_path / "csv") if f.endswith(".csv"))
    assert text.startswith("obs_id,var_id,dor_id,obs_date,operiod,fact,received_at")


def test_partitioned_export_rewrites_only_present_partitions(spark, tmp_path):
    cols = "obs_id bigint, var_key string, road_key string, dor_name string, var_name string, obs_date timestamp_ntz, year int, operiod string, fact double"
    t = dt.datetime(2001, 1, 31)
    first = spark.createDataFrame([(1, "a", "001", "N", "A", t, 2001, " H", 1.0), (2, "a", "001", "N", "A", t, 2002, "P", 2.0),
                                   (3, "a", None, None, None, None, None, None, None)], cols)
    path = str(tmp_path / "by_year")
    assert rows_equal(export_partitioned(spark, first, path).collect(), first.collect())
    second = spark.createDataFrame([(4, "b", "002", "S", "B", t, 2002, "P", 5.0)], cols)
    out = export_partitioned(spark, second, path)
    assert sorted(r.obs_id for r in out.collect()) == [1, 3, 4]
    # an empty period type is no missing one: neither load replaces the other's rows
    third = spark.createDataFrame([(5, "b", "002", "S", "B", None, None, "", 5.0)], cols)
    assert sorted(r.obs_id for r in export_partitioned(spark, third, path).collect()) == [1, 3, 4, 5]


def test_partitions_have_files_by_their_size(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 16).select("id", F.when(F.col("id") > 9, "large").when(F.col("id") > 0, "small").alias("size"))
    write_partitioned(rows, str(tmp_path), ["size"], rows_per_file=250)
    files = {folder: [f for f in os.listdir(tmp_path / folder) if f.endswith(".parquet")] for folder in os.listdir(tmp_path) if "=" in folder}
    counts = {folder: len(found) for folder, found in files.items()}
    assert counts.pop("size=large") in (2, 3, 4)  # two of its four parts may fall to one task
    assert counts == {"size=small": 1, "size=__HIVE_DEFAULT_PARTITION__": 1}
    assert spark.read.parquet(str(tmp_path)).count() == 1000


def test_a_task_writes_one_file_of_a_partitioned_dataset(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 4).select("id", (F.col("id") % 20).alias("group"))
    write_partitioned(rows, str(tmp_path), ["group"], rows_per_file=30)
    files = [f for folder in os.listdir(tmp_path) if "=" in folder for f in os.listdir(tmp_path / folder) if f.endswith(".parquet")]
    tasks = {f.split("-")[1] for f in files}  # part-<task>-...
    assert len(files) == len(tasks) == 40
    assert spark.read.parquet(str(tmp_path)).count() == 1000


def test_period_dictionary_refuses_a_repeated_name(spark):
    good = spark.createDataFrame([("H", "a", 12, True), ("h", "b", None, True)],
                                 "name string, description string, months int, cumulative boolean")
    assert load_period_dictionary(good).count() == 2
    bad = good.unionByName(spark.createDataFrame([("H", "c", 1, False)], good.schema))
    with pytest.raises(Exception, match="repeated name"):
        load_period_dictionary(bad).collect()
