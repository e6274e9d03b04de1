"""The input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.dictionaries import with_file_order


def read_table(spark: SparkSession, root: str, name: str, file_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``root``; with ``file_order`` add ``_ord``, the stored row position."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return with_file_order(df) if file_order else df


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None before anything was written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
