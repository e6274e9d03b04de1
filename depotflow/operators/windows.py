"""Running totals and running maxima in a given order, computed in bounded pieces.

A plain window over a partition key puts every row of a key into one task; a key can hold a
large share of all rows. Here rows are cut into chunks of the order column. Each chunk gets
the aggregate of all earlier chunks of its key (a small table of keys x chunks), and the
running value inside a chunk starts from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.keys import bucket_of, order_buckets
from depotflow.operators.lookup import stored


def running_aggregate(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                      how: str = "sum", exclusive: bool = False, chunks: int | None = None) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per ``keys`` in ``order``.

    ``order`` is numeric and unique. Nulls in ``value`` contribute nothing. With
    ``exclusive`` the current row is left out (the aggregate of strictly earlier rows).
    For ``sum`` the result is 0 before any value; for ``max`` it is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    keys = list(keys)
    chunk = order_buckets(df, order, chunks)
    tagged = df.withColumn("_chunk", chunk)
    if how == "sum":
        contrib = F.coalesce(F.col(value), F.lit(0).cast(df.schema[value].dataType))
        part = F.sum(contrib)
    else:
        part = F.max(value)
    per_chunk = tagged.groupBy(*keys, "_chunk").agg(part.alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset_agg = F.sum("_part") if how == "sum" else F.max("_part")
    offsets = per_chunk.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                               offset_agg.over(earlier).alias("_offset"))
    # One row per (key, chunk), written so that Spark knows its size: where it can be broadcast, the
    # rows are shuffled only once, for the window below.
    offsets = stored(offsets, "offsets")
    cond = tagged["_chunk"] == offsets["_k_chunk"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(offsets[f"_k_{k}"])
    joined = tagged.join(offsets, cond, "left").drop("_k_chunk", *[f"_k_{k}" for k in keys])
    end = -1 if exclusive else 0
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    if how == "sum":
        local = F.coalesce(F.sum(contrib).over(inside), F.lit(0))
        result = F.coalesce(F.col("_offset"), F.lit(0)) + local
    else:
        local = F.max(value).over(inside)
        result = F.greatest(F.col("_offset"), local)
    return joined.withColumn(out, result).drop("_chunk", "_offset")


def neighbour_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                    previous: bool = True, chunks: int | None = None,
                    bounds: list[float] | None = None) -> DataFrame:
    """Add ``out``: ``value`` on the previous (or next) row of the same ``keys`` in ``order``.

    The same result as ``lag``/``lead`` over a window partitioned by ``keys``, without putting
    all rows of one key into one task. ``order`` is numeric and unique. ``out`` is null on a
    key's first (or last) row. A null ``value`` on the neighbouring row is returned as null.
    ``bounds`` (from ``order_bounds``) may be given to share one set of chunks between calls.
    """
    keys = list(keys)
    chunk = bucket_of(order, bounds) if bounds is not None else order_buckets(df, order, chunks)
    tagged = df.withColumn("_chunk", chunk)
    # The value is wrapped in a struct so that "no neighbour" (null struct) and "neighbour
    # holds null" (struct of null) stay apart.
    boxed = F.struct(F.col(value).alias("v"))
    edge = F.max_by(boxed, order) if previous else F.min_by(boxed, order)
    per_chunk = tagged.groupBy(*keys, "_chunk").agg(edge.alias("_edge"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carried = F.lag("_edge").over(by_chunk) if previous else F.lead("_edge").over(by_chunk)
    carry = per_chunk.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                             carried.alias("_carry"))
    carry = stored(carry, "offsets")  # one row per (key, chunk) that holds rows
    cond = tagged["_chunk"] == carry["_k_chunk"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(carry[f"_k_{k}"])
    joined = tagged.join(carry, cond, "left").drop("_k_chunk", *[f"_k_{k}" for k in keys])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    local = F.lag(boxed).over(inside) if previous else F.lead(boxed).over(inside)
    return joined.withColumn(out, F.coalesce(local, F.col("_carry")).getField("v")).drop("_chunk", "_carry")
