"""Sets of tables that readers see all at once.

The tables of a release are written to a folder of their own. Only then is the release added to the manifest,
as one small file, which appears whole or not at all. So a run that stops half-way leaves the release before it
in place, no reader meets old and new tables side by side, and earlier releases stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sources.tables import read_if_present

MANIFEST = "release bigint, folder string, table_name string, format string, row_count bigint"


class Release:
    """A set of tables in the making. Tables can be built from those already written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.folder = f"releases/{uuid.uuid4().hex}"
        self.entries: list[tuple[str, str, int]] = []

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write a table once and return it as stored."""
        path = f"{self.root}/{self.folder}/{name}"
        df.write.format(fmt).save(path)
        stored = self.spark.read.format(fmt).load(path)
        self.entries.append((name, fmt, stored.count()))
        return stored

    def publish(self) -> int:
        """Show the tables to readers; returns the number of the release, counted from 1."""
        log = releases(self.spark, self.root)
        number = 1 + (log.agg(F.coalesce(F.max("release"), F.lit(0))).first()[0] if log else 0)
        rows = [(number, self.folder, *entry) for entry in self.entries]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return number


def releases(spark: SparkSession, root: str) -> DataFrame | None:
    """One row for each table of each release below ``root``, or None before the first."""
    return read_if_present(spark, f"{root.rstrip('/')}/manifest")


def read_release(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The tables of one release, by default the latest. Of two runs that took the same number, one counts."""
    log = releases(spark, root)
    if log is None:
        raise FileNotFoundError(f"nothing was published below {root}")
    chosen = log if number is None else log.filter(F.col("release") == number)
    last = chosen.agg(F.max(F.struct("release", "folder")).alias("last")).select("last.*").first()
    if last["folder"] is None:
        raise FileNotFoundError(f"release {number} was not published below {root}")
    tables = log.filter(F.col("folder") == last["folder"]).collect()
    return {t["table_name"]: spark.read.format(t["format"]).load(f"{root.rstrip('/')}/{t['folder']}/{t['table_name']}")
            for t in tables}


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the rows of a table changed: ``(rows_before, rows_after, rows_added, rows_removed)``.

    Rows compare in all columns, nulls equal, and repeats count singly. Both sides are counted per distinct row,
    so each table is read and moved once.
    """
    columns = [F.col(f"`{name}`") for name in before.columns]
    old, new = F.lit(1).alias("old"), F.lit(0).alias("new")
    both = before.select(*columns, old, new).union(after.select(*columns, F.lit(0), F.lit(1)))
    counted = both.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more = F.col("new") - F.col("old")
    sums = {"rows_before": F.col("old"), "rows_after": F.col("new"), "rows_added": F.greatest(more, F.lit(0)),
            "rows_removed": F.greatest(-more, F.lit(0))}
    return counted.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])
