"""Checks and derived views of the client register: conflicts, co-owners, history, households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions import car_key
from depotflow.operators.graph import connected_components
from depotflow.operators.keys import order_bounds
from depotflow.operators.windows import neighbour_value


def passport_licence_conflicts(staged: DataFrame) -> DataFrame:
    """Passports seen with more than one driving licence, with the licence the warehouse uses."""
    rows = staged.filter(F.col("passport") != "")
    out = rows.groupBy("passport").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"), F.count(F.lit(1)).alias("line_count"),
        F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
        F.max_by("license", "line_id").alias("current_license"))
    return out.filter(F.size("licenses") > 1)


def co_owned_cars(staged: DataFrame) -> DataFrame:
    """Cars (exact VIN text) listed under more than one passport."""
    rows = staged.filter((F.col("vin") != "") & (F.col("passport") != ""))
    out = rows.groupBy("vin").agg(F.array_sort(F.collect_set("passport")).alias("passports"),
                                  F.count(F.lit(1)).alias("line_count"))
    out = out.withColumn("owner_count", F.size("passports").cast("bigint"))
    return out.filter(F.col("owner_count") > 1).select("vin", "passports", "owner_count", "line_count")


HISTORY_COLUMNS = ["passport", "license", "valid_from_line", "valid_to_line", "is_current"]


def _version_starts(lines: DataFrame, previous: DataFrame | None = None,
                    bounds: list[float] | None = None) -> DataFrame:
    """Lines where a passport's licence changes, ``(passport, license, valid_from_line)``.

    The previous line of a passport is found in bounded pieces of ``line_id`` order, so a
    passport with a very large share of the register is not held by one task.
    """
    flagged = neighbour_value(lines, ["passport"], "line_id", "license", "_prev", bounds=bounds)
    prev = F.col("_prev")
    if previous is not None:
        flagged = flagged.join(previous, "passport", "left")
        # The first batch line of a passport has no previous line in the batch; it compares
        # with the stored current version.
        prev = F.coalesce(F.col("_prev"), F.col("_stored_license"))
    flagged = flagged.withColumn("_prev", prev)
    starts = flagged.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("license")))
    return starts.select("passport", "license", F.col("line_id").alias("valid_from_line"))


def _close(versions: DataFrame, bounds: list[float] | None = None) -> DataFrame:
    nxt = neighbour_value(versions, ["passport"], "valid_from_line", "valid_from_line", "valid_to_line",
                          previous=False, bounds=bounds)
    return nxt.select("passport", "license", "valid_from_line", "valid_to_line",
                      F.col("valid_to_line").isNull().alias("is_current"))


def client_history_scd2(staged: DataFrame) -> DataFrame:
    """Licence history per passport: a version per change of licence in register order."""
    lines = staged.filter(F.col("passport") != "").select("passport", "license", "line_id")
    bounds = order_bounds(lines, "line_id")
    return _close(_version_starts(lines, bounds=bounds), bounds)


def merge_client_history(history: DataFrame, staged_batch: DataFrame) -> DataFrame:
    """Merge register lines that follow ``history`` into it (type-2 slowly changing dimension).

    New versions start where a licence differs from the passport's previous line, the first
    batch line comparing with the stored current version. A current version that is followed
    by a new one is closed at the new version's first line. Versions start at line ids, so
    one set of ``line_id`` chunks serves both the line and the version lookups.
    """
    lines = staged_batch.filter(F.col("passport") != "").select("passport", "license", "line_id")
    bounds = order_bounds(lines, "line_id")
    current = history.filter("is_current").select("passport", F.col("license").alias("_stored_license"))
    new = _version_starts(lines, current, bounds)
    first_new = new.groupBy(F.col("passport").alias("_p")).agg(F.min("valid_from_line").alias("_next"))
    closed = history.join(first_new, history["passport"] == first_new["_p"], "left").select(
        "passport", "license", "valid_from_line",
        F.when(F.col("is_current") & F.col("_next").isNotNull(), F.col("_next")).otherwise(F.col("valid_to_line"))
        .alias("valid_to_line"),
        (F.col("is_current") & F.col("_next").isNull()).alias("is_current"))
    return closed.unionByName(_close(new, bounds)).select(*HISTORY_COLUMNS)


def client_household_components(staged: DataFrame) -> DataFrame:
    """Households: passports linked, directly or through others, by sharing a car.

    Each car links its passports to the car's smallest passport (a star, never all pairs),
    and connected components join the stars.
    """
    rows = staged.filter(F.col("passport") != "").select("passport", car_key("vin").alias("car"))
    nodes = rows.select(F.col("passport").alias("node"))
    cars = rows.filter(F.col("car").isNotNull())
    hub = cars.groupBy("car").agg(F.min("passport").alias("_hub"))
    edges = cars.join(hub, "car").select(F.col("passport").alias("src"), F.col("_hub").alias("dst"))
    labels = connected_components(nodes, edges)
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(size, "component").select(F.col("node").alias("passport"),
                                                 F.col("component").alias("household"), "household_size")
