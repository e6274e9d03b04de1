"""Joins against lookup tables that are computed once and whose size is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from depotflow.settings import fresh_dir


def stored(df: DataFrame, purpose: str = "lookup") -> DataFrame:
    """``df`` written once below the checkpoint folder and read back.

    However often the result is used, ``df`` is computed once. Spark then knows its size in bytes, and broadcasts
    it in a join exactly when that is below ``spark.sql.autoBroadcastJoinThreshold``. A table that is read
    from files as it is needs no such copy.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_safe_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Join on null-safe equality of ``(left_col, right_col)`` pairs and drop the right keys.

    Right-side key columns must not clash with left-side names; the other right columns are kept as they are.
    """
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    return joined.drop(*[right[r] for _, r in pairs])
