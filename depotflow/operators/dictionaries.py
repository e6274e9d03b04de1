"""Dictionaries built from tables: last row wins, or unique keys enforced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_file_order(df: DataFrame, name: str = "_ord") -> DataFrame:
    """Add a column giving each row's position in the files it was read from.

    The value is ``(file path, row index)``; it orders rows as they are stored, which is what
    "the later row wins" refers to. Only valid directly on a scan of files. Formats without a row
    index count the rows of each block of a file as they are read.
    """
    known = df.select("_metadata").schema[0].dataType.names
    row = F.col("_metadata.row_index") if "row_index" in known else F.struct(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row")))


def last_wins(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key, taking the values of the key's row with the largest ``order``.

    This is a partial aggregation, so a key holding many rows is combined map-side.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{v}").alias(v) for v in values])


def index_unique(df: DataFrame, key: str) -> DataFrame:
    """Key the rows of ``df`` by ``key`` and fail when a key occurs more than once.

    The check runs inside the query: the first output row of a repeated key raises, so a bad
    dictionary yields no output at all.
    """
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .select(F.col(key).alias("_bad_key"), F.lit(True).alias("_repeated")))
    checked = df.join(bad, df[key].eqNullSafe(bad["_bad_key"]), "left")
    guard = F.when(F.col("_repeated"), F.raise_error(
        F.concat(F.lit(f"repeated {key} in dictionary: "), F.coalesce(F.col(key).cast("string"), F.lit("null")))))
    return (checked.withColumn("_guard", guard).filter(F.col("_guard").isNull())
            .drop("_guard", "_bad_key", "_repeated"))
