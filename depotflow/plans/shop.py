"""Analytics over the repair shop's conformed tasks and order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions import car_key, drop_initials, month_start, parse_hours, parse_work_date, strip_ws
from depotflow.operators import last_wins
from depotflow.plans.conform import EXPECTED_HEADERS, PRICE_HEADER, staged_price, trimmed_headers


def with_task_dates(tasks: DataFrame) -> DataFrame:
    """Tasks plus ``work_date`` (parsed sheet name), ``hours_value`` (parsed hours) and ``car_key``."""
    return tasks.withColumns({
        "work_date": parse_work_date("date"),
        "hours_value": parse_hours("number_of_hours"),
        "car_key": car_key("vin"),
    })


def _revenue(price: str = "price_of_repair"):
    """The sum of the prices; null if mistyped ones make it too large for a bigint."""
    return F.coalesce(F.sum(F.col(price).cast("decimal(38,0)")), F.lit(0)).try_cast("bigint")


def daily_shop_summary(tasks: DataFrame) -> DataFrame:
    """Tasks, revenue, hours, cars and sheets per work date (an unreadable date is one row)."""
    t = with_task_dates(tasks)
    return t.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("tasks"), F.count("price_of_repair").alias("priced_tasks"),
        _revenue().alias("revenue"), F.sum("hours_value").alias("hours"),
        F.countDistinct("vin").alias("distinct_vins"), F.countDistinct("workbook", "sheet_pos").alias("sheets"))


def mechanic_monthly_workload(tasks: DataFrame) -> DataFrame:
    """Tasks, hours and revenue per cleaned mechanic surname and month."""
    t = with_task_dates(tasks).withColumn("master_key", drop_initials("master"))
    t = t.filter(F.col("master_key").isNotNull() & (F.col("master_key") != "") & F.col("work_date").isNotNull())
    return t.groupBy("master_key", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("hours_value").alias("hours"), _revenue().alias("revenue"))


def mechanic_weighted_hours(tasks: DataFrame, resolved: DataFrame, mechanics: DataFrame) -> DataFrame:
    """The pay base of each mechanic and month: hours worked times the pay coefficient of the staff list.

    ``resolved`` names the mechanic of each task (``resolve_task_mechanics``); tasks without one count under a null
    ``emp_num``, those without a readable date under a null month. ``mechanics`` carries ``_ord``, the stored row
    position: the last coefficient that is filled counts.
    """
    worked = with_task_dates(tasks).join(resolved.select("row_id", "emp_num"), "row_id")
    months = worked.groupBy("emp_num", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("hours_value").alias("hours"))
    coefficients = last_wins(mechanics.filter(F.col("coeff").isNotNull()), ["emp_num"], ["coeff"], "_ord")
    return months.join(coefficients, "emp_num", "left").select(
        "emp_num", "month", "tasks", "hours", "coeff", (F.col("hours") * F.col("coeff")).alias("weighted_hours"))


def mechanic_revenue_rank(workload: DataFrame) -> DataFrame:
    """Monthly ranking of mechanics by revenue; ties share a rank and the next rank skips."""
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return workload.select("month", "master_key", "revenue", F.rank().over(w).cast("int").alias("rank"))


def revenue_by_operation(tasks: DataFrame) -> DataFrame:
    """Revenue, volume, average price and hours per repair operation (exact text)."""
    t = with_task_dates(tasks).filter(F.col("operation").isNotNull())
    out = t.groupBy("operation").agg(
        F.count(F.lit(1)).alias("tasks"), F.count("price_of_repair").alias("priced_tasks"),
        _revenue().alias("revenue"), F.sum("hours_value").alias("hours"))
    return out.select("operation", "tasks", "priced_tasks", "revenue",
                      F.when(F.col("priced_tasks") > 0, F.col("revenue") / F.col("priced_tasks")).alias("avg_price"),
                      "hours")


def revenue_by_manufacturer_model(tasks: DataFrame) -> DataFrame:
    """Revenue and volume per car maker and model."""
    t = tasks.filter(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
    return t.groupBy("manufacturer", "model").agg(
        F.count(F.lit(1)).alias("tasks"), _revenue().alias("revenue"), F.countDistinct("vin").alias("distinct_vins"))


def client_spend_summary(fact: DataFrame) -> DataFrame:
    """Spend per client from the order fact, each task counted once despite join fan-out."""
    pairs = fact.filter(F.col("client_id").isNotNull()).select(
        "client_id", "row_id", "vin", "price", parse_work_date("work_date").alias("day")).distinct()
    return pairs.groupBy("client_id").agg(
        F.countDistinct("row_id").alias("tasks"), F.countDistinct("vin").alias("cars"),
        _revenue("price").alias("spend"),
        F.min("day").alias("first_work_date"), F.max("day").alias("last_work_date"))


def car_service_history(tasks: DataFrame) -> DataFrame:
    """Every task of each car in date order (unreadable dates last, ties by row id).

    The history of one car is one output value, so it is gathered in one task; the sort runs
    on that array only.
    """
    t = with_task_dates(tasks).filter(F.col("car_key").isNotNull())
    visit = F.struct(F.col("work_date").isNull().alias("_late"), "work_date", "row_id", "operation",
                     F.col("price_of_repair").alias("price"))
    grouped = t.groupBy("car_key").agg(
        F.sort_array(F.collect_list(visit)).alias("_visits"), F.count(F.lit(1)).alias("task_count"),
        _revenue().alias("total_price"))
    visits = F.transform("_visits", lambda v: F.struct(
        v["work_date"].alias("work_date"), v["operation"].alias("operation"), v["price"].alias("price"),
        v["row_id"].alias("row_id")))
    return grouped.select("car_key", visits.alias("visits"), "task_count", "total_price")


def top_operations_per_manufacturer(tasks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent operations of each car maker, ties by operation text."""
    t = tasks.filter(F.col("manufacturer").isNotNull() & F.col("operation").isNotNull())
    counts = t.groupBy("manufacturer", "operation").agg(F.count(F.lit(1)).alias("tasks"))
    w = Window.partitionBy("manufacturer").orderBy(F.desc("tasks"), F.asc("operation"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("manufacturer", "rank", "operation", "tasks")


def repeat_repairs_30d(tasks: DataFrame, days: int = 30) -> DataFrame:
    """Tasks repeating an operation on the same car 1 to ``days`` days after an earlier one.

    No pairs of tasks are formed. Days are cut into buckets of ``days`` days; every task is
    placed in its own bucket and, as a possible earlier task only, in the next bucket. A range
    window per (car, operation, bucket) then finds the latest earlier task within ``days`` days
    (ties on the date go to the largest row id), so a car that comes back very often is still
    spread over many buckets.
    """
    t = with_task_dates(tasks).filter(F.col("operation").isNotNull() & F.col("work_date").isNotNull()
                                      & F.col("car_key").isNotNull()).select(
        "row_id", "car_key", "operation", "work_date", F.unix_date("work_date").alias("_day"))
    t = t.withColumn("_bucket", F.floor(F.col("_day") / days))
    own = t.withColumn("_target", F.lit(True))
    carried = t.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_target", F.lit(False))
    both = own.unionByName(carried)
    w = Window.partitionBy("car_key", "operation", "_bucket").orderBy("_day").rangeBetween(-days, -1)
    prev = F.max(F.struct(F.col("_day"), F.col("row_id"))).over(w)
    found = both.withColumn("_prev", prev).filter(F.col("_target") & F.col("_prev").isNotNull())
    return found.select("row_id", "car_key", "operation", "work_date",
                        F.col("_prev.row_id").alias("previous_row_id"),
                        (F.col("_day") - F.col("_prev._day")).cast("int").alias("days_since"))


def workbook_inventory(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per workbook: sheets, rows, sheets without a price column, covered dates and arrival delay."""
    per_sheet_rows = rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("_rows"))
    s = sheets.select("sheet_id", "workbook", "received_at",
                      F.array_contains(trimmed_headers("headers"), PRICE_HEADER).alias("_priced"),
                      parse_work_date("sheet_name").alias("_day"))
    joined = s.join(per_sheet_rows, "sheet_id", "left")
    out = joined.groupBy("workbook").agg(
        F.count(F.lit(1)).alias("sheets"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(~F.col("_priced"), True)).alias("sheets_without_price"),
        F.min("_day").alias("first_work_date"), F.max("_day").alias("last_work_date"),
        F.max("received_at").alias("received_at"))
    return out.withColumn("delay_days", F.datediff(F.to_date("received_at"), F.col("last_work_date")).cast("int"))


def approx_price_quantiles_by_operation(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the repair price per operation."""
    t = tasks.filter(F.col("operation").isNotNull() & F.col("price_of_repair").isNotNull())
    out = t.groupBy("operation").agg(F.count(F.lit(1)).alias("priced_tasks"),
                                     F.percentile_approx("price_of_repair", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("operation", "priced_tasks", F.col("_q")[0].cast("bigint").alias("median_price"),
                      F.col("_q")[1].cast("bigint").alias("p90_price"))


def approx_distinct_cars_per_month(tasks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Tasks and the approximate number of distinct cars per month.

    Each month keeps a mergeable HyperLogLog sketch (2^``lg_k`` buckets, about 0.8% error);
    small counts are held exactly in the sketch's list mode.
    """
    t = with_task_dates(tasks).filter(F.col("car_key").isNotNull() & F.col("work_date").isNotNull())
    out = t.groupBy(month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks"), F.hll_sketch_agg("car_key", lg_k).alias("_sketch"))
    return out.select("month", "tasks", F.hll_sketch_estimate("_sketch").cast("bigint").alias("distinct_cars"))


def operation_baskets(tasks: DataFrame) -> DataFrame:
    """One basket per car and work date: the set of its distinct operations."""
    t = with_task_dates(tasks).filter(F.col("operation").isNotNull() & F.col("car_key").isNotNull()
                                      & F.col("work_date").isNotNull())
    return t.groupBy("car_key", "work_date").agg(F.collect_set("operation").alias("items"))


def frequent_operation_pairs(tasks: DataFrame, min_baskets: int = 2, min_share: float = 0.001) -> DataFrame:
    """Operation pairs done together on one car on one day, with support and confidence.

    A pair is kept when it is in at least ``min_baskets`` baskets and at least ``min_share`` of all
    baskets. No pair is more frequent than its rarer operation, so operations below these bounds leave
    their baskets before the pairs are listed.
    """
    baskets = operation_baskets(tasks)
    n = baskets.count()
    per_mille = int(round(1 / min_share))
    items = baskets.select("car_key", "work_date", F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") >= min_baskets) & (F.col("n") * per_mille >= n))
    left = items.join(often, "item").groupBy("car_key", "work_date").agg(
        F.sort_array(F.collect_list(F.struct("item", "n"))).alias("items"))
    first = left.select("items", F.posexplode("items").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("support"))
    pairs = pairs.filter((F.col("support") >= min_baskets) & (F.col("support") * per_mille >= n))
    return pairs.select(
        F.col("a.item").alias("op_a"), F.col("b.item").alias("op_b"), "support",
        (F.col("support") / F.lit(float(n or 1))).alias("support_share"), (F.col("support") / F.col("a.n")).alias("confidence_ab"),
        (F.col("support") / F.col("b.n")).alias("confidence_ba"))


def price_rule_disagreement(priced: DataFrame) -> DataFrame:
    """Tasks where the staging price rule (first digit run) and the warehouse rule differ.

    ``priced`` is conform_tasks_with_price_text.
    """
    rows = priced.filter(F.col("has_price_header") & F.col("price_text").isNotNull())
    out = rows.select("row_id", "price_text", staged_price(F.col("price_text")).alias("staged_price"),
                      F.col("price_of_repair").alias("warehouse_price"))
    return out.filter(~F.col("staged_price").eqNullSafe(F.col("warehouse_price")))


def unmatched_task_links(tasks: DataFrame, mechanics: DataFrame, staged: DataFrame) -> DataFrame:
    """Tasks whose mechanic or register match count is not exactly one.

    Counts are taken per key first, so the check never forms the fan-out of fact_order.
    """
    mech = mechanics.groupBy(drop_initials("last_name").alias("_mkey")).agg(
        F.count(F.lit(1)).alias("mechanic_matches"))
    reg = staged.groupBy(F.col("vin").alias("_vkey")).agg(F.count(F.lit(1)).alias("client_matches"))
    t = tasks.select("row_id", "master", "vin", drop_initials("master").alias("_tm"))
    joined = t.join(mech, t["_tm"] == mech["_mkey"], "left").join(reg, t["vin"] == reg["_vkey"], "left")
    out = joined.select("row_id", "master", "vin",
                        F.coalesce("mechanic_matches", F.lit(0)).cast("bigint").alias("mechanic_matches"),
                        F.coalesce("client_matches", F.lit(0)).cast("bigint").alias("client_matches"))
    return out.filter((F.col("mechanic_matches") != 1) | (F.col("client_matches") != 1))


def sheet_header_audit(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Each sheet's header row against the eight expected headers."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADERS])
    trimmed = trimmed_headers("headers")
    present = F.filter(expected, lambda e: F.array_contains(trimmed, e))
    positions = F.transform(present, lambda e: F.array_position(trimmed, e))
    counts = rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("_rows"))
    audited = sheets.select(
        "sheet_id", "workbook", "sheet_pos",
        F.filter(expected, lambda e: ~F.array_contains(trimmed, e)).alias("missing"),
        F.filter(trimmed, lambda h: ~F.array_contains(expected, h)).alias("unknown"),
        F.exists("headers", lambda h: h != strip_ws(h)).alias("padded"),
        (positions != F.array_sort(positions)).alias("reordered"))
    return audited.join(counts, "sheet_id", "left").select(
        "sheet_id", "workbook", "sheet_pos", "missing", "unknown", "padded", "reordered",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"))
