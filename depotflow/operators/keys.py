"""Dense surrogate keys in order of first appearance, computed without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.settings import fresh_dir


def order_bounds(df: DataFrame, order: str, buckets: int | None = None) -> list[float]:
    """Bounds cutting the numeric column ``order`` into about ``buckets`` equal-count buckets.

    The bounds are approximate quantiles, so each bucket holds about ``1/buckets`` of the
    rows whatever the distribution. Only the bounds (``buckets - 1`` numbers) reach the driver.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    return sorted(set(float(b) for b in df.approxQuantile(order, probs, 1.0 / (4 * n)) if b is not None))


def bucket_of(order: str, bounds: list[float]) -> Column:
    """The bucket number of ``order``: how many of the sorted ``bounds`` lie below it.

    A binary search over the bounds (steps of descending powers of two), so a row costs
    about log2(len(bounds)) comparisons however many buckets there are.
    """
    if not bounds:
        return F.lit(0)
    n = len(bounds)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    x = F.col(order).cast("double")
    steps = []
    step = 1
    while step * 2 <= n:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2

    def lift(acc, s):
        nxt = acc + s
        return F.when((nxt <= n) & (F.element_at(arr, nxt) < x), nxt).otherwise(acc)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lift)


def order_buckets(df: DataFrame, order: str, buckets: int | None = None) -> Column:
    """An order-preserving bucket number for the numeric column ``order`` (see ``order_bounds``)."""
    return bucket_of(order, order_bounds(df, order, buckets))


def assign_dense_ids(members: DataFrame, order: str | list[str], id_col: str = "id",
                     buckets: int | None = None, bucket_by: str | None = None) -> DataFrame:
    """Number members 1..n without gaps in ascending ``order``.

    ``order`` (one column or several) must be non-null and unique per member, for example the
    smallest row id of the member's rows. Members are cut into buckets of the numeric column
    ``bucket_by`` (default: ``order`` itself), which must be the leading sort field; rows are
    numbered inside each bucket and shifted by the sizes of the earlier buckets, a table of one
    row per bucket. The members are written once below the checkpoint folder, as the bounds, the
    sizes and the numbering all read them.
    """
    stored = fresh_dir(members.sparkSession, "members")
    members.write.parquet(stored)
    members = members.sparkSession.read.parquet(stored)
    order_cols = [order] if isinstance(order, str) else list(order)
    bucket = order_buckets(members, bucket_by or order_cols[0], buckets)
    tagged = members.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    return numbered.drop("_bucket", "_offset")
