"""Dataset writers. Each replaces its target as a whole, so a rerun gives the same dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.operators.lookup import null_safe_join, stored
from depotflow.sinks.releases import Release

# CSV options that keep every value as it is: no trimming, quotes doubled, timestamps to the
# microsecond. Null is written as \N and the empty string as "", so the two stay distinct on
# reading (Spark reads an unquoted empty field and a quoted one alike when null is ""). A text that
# could be taken for the null marker gets one more backslash, which reading takes off.
CSV_NULL = "\\N"
CSV_NULL_LIKE = r"^\\+N$"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing the dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as CSV files with a header line, replacing the dataset at ``path``.

    No file has more than ``rows_per_file`` rows: as quoted text may hold line breaks, one task reads a whole file.
    """
    marked = {name: F.when(F.col(f"`{name}`").rlike(CSV_NULL_LIKE), F.concat(F.lit("\\"), F.col(f"`{name}`")))
              .otherwise(F.col(f"`{name}`")) for name, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines records: non-ASCII text as characters, null fields written explicitly."""
    (df.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8")
     .json(path))


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = 5_000_000) -> None:
    """Write Parquet partitioned by ``columns``; only partitions present in ``df`` are replaced.

    The partitions are counted first. Each gets at most one file for every ``rows_per_file`` rows it has or begins, so
    small ones are not scattered over the files of all tasks and a large one is written by many. A task writes one
    file, so what it sorts in memory does not grow with the table.
    """
    parts = [F.col(name).alias(f"_part_{name}") for name in columns]
    files = F.ceil(F.count(F.lit(1)) / rows_per_file)
    counted = df.groupBy(*parts).agg(files.alias("_files"))
    earlier = Window.orderBy(*[f"_part_{name}" for name in columns]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(counted.withColumn("_first", F.coalesce(F.sum("_files").over(earlier), F.lit(0))), "partitions")
    spread = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in df.columns]), "_files")
    sized = null_safe_join(df, sizes, [(name, f"_part_{name}") for name in columns], how="inner")
    total = sizes.agg(F.coalesce(F.sum("_files"), F.lit(1))).first()[0]
    (sized.repartitionById(total, (F.col("_first") + spread).cast("int")).drop("_files", "_first").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                   fmt: str = "parquet", name_col: str = "table_name") -> DataFrame:
    """Publish a set of tables as a new release below ``root`` and return ``(name, row_count)``.

    Counts are read back from the written datasets, so they describe what was published. ``read_release`` gives the
    tables; until all are written it gives those of the release before.
    """
    release = Release(spark, root)
    for name, df in tables.items():
        release.write(name, df, fmt)
    release.publish()
    return spark.createDataFrame([(name, count) for name, _, count in release.entries], f"{name_col} string, row_count bigint")
