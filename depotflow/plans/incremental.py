"""Incremental maintenance: dimensions with stable ids and an appended order fact.

New input arrives in batches (register lines in line order, workbooks in arrival order). Each
batch is merged into tables written under a work folder; a member already present keeps its
id, and a new member gets the next id after the current maximum in order of first appearance
within the batch. Applying a batch twice adds nothing, and a job called again with the same work
folder takes only what has arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import assign_dense_ids, order_bounds
from depotflow.plans.conform import conform_tasks
from depotflow.plans.register import merge_client_history
from depotflow.plans.staging import stage_clients
from depotflow.plans.warehouse import CLIENT_MEMBER, dim_client, fact_order, split_client_names
from depotflow.sources.tables import read_if_present

OPERATION_COLUMNS = ["id", "name", "first_row_id", "first_received_at"]


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return cond


def merge_members(dim: DataFrame, candidates: DataFrame, member_cols: Sequence[str], order: str | list[str],
                  bucket_by: str | None = None) -> DataFrame:
    """Append the candidates not yet in ``dim`` with ids after ``dim``'s largest id.

    ``candidates`` has one row per member with its first-appearance ``order``; members compare
    null-safely on ``member_cols``. Existing rows are returned unchanged.
    """
    existing = dim.select(*[F.col(c).alias(f"_r_{c}") for c in member_cols])
    fresh = candidates.join(existing, _null_safe(candidates, existing, member_cols), "left_anti")
    base = dim.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).first()["_top"]
    numbered = assign_dense_ids(fresh, order, "_new_id", bucket_by=bucket_by)
    added = numbered.withColumn("id", (F.col("_new_id") + F.lit(base)).cast("bigint"))
    return dim.unionByName(added.select(*dim.columns))


def client_candidates(staged_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of a batch of staged register rows, and the rows quarantined for long names."""
    split = split_client_names(staged_batch)
    members = split.filter(F.col("name_parts") <= 3).groupBy(*CLIENT_MEMBER).agg(F.min("line_id").alias("_first"))
    quarantine = split.filter(F.col("name_parts") > 3).select("line_id", "full_client_name", "passport", "license", "vin")
    return members, quarantine


def merge_client_batch(dim: DataFrame, lines_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of raw register lines into the client dimension."""
    members, quarantine = client_candidates(stage_clients(lines_batch))
    return merge_members(dim, members, CLIENT_MEMBER, "_first"), quarantine


def operation_candidates(tasks_batch: DataFrame, received: DataFrame) -> DataFrame:
    """Operations of a batch of tasks with their first row and its workbook's arrival time.

    Within a batch the order is (received_at, workbook, row_id).
    """
    t = tasks_batch.join(received, "workbook")
    first = F.min(F.struct("received_at", "workbook", "row_id")).alias("_f")
    return t.groupBy(F.col("operation").alias("name")).agg(first).select(
        "name", F.col("_f.received_at").alias("first_received_at"), F.col("_f.workbook").alias("_wb"),
        F.col("_f.row_id").alias("first_row_id"),
        F.unix_micros(F.col("_f.received_at").cast("timestamp")).alias("_lead"))


def merge_operation_batch(dim: DataFrame, tasks_batch: DataFrame, received: DataFrame) -> DataFrame:
    """Merge the operations of one batch of workbooks into the operation dimension."""
    cands = operation_candidates(tasks_batch, received)
    return merge_members(dim, cands, ["name"], ["_lead", "_wb", "first_row_id"], bucket_by="_lead")


class Progress(NamedTuple):
    """Where a maintained table stands: its latest version, the log of what went into it, the next batch."""

    table: DataFrame
    log: DataFrame | None
    next_batch: int


def resume(spark: SparkSession, work: str, name: str, empty: DataFrame) -> Progress:
    """The state that earlier runs left below ``work``.

    A batch counts once it is in ``work/processed``, which is written last; what a broken-off batch left is
    written anew.
    """
    log = read_if_present(spark, f"{work}/processed")
    if log is None:
        return Progress(empty, None, 0)
    last = log.agg(F.max("batch")).first()[0]
    return Progress(spark.read.parquet(f"{work}/{name}/v{last:06d}"), log, last + 1)


def empty_operation_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id bigint, name string, first_row_id bigint, first_received_at timestamp_ntz")


def empty_client_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id bigint, passport string, license string, last_name string, "
                                     "first_name string, patronymic string")


def replay_workbooks(spark: SparkSession, sheets: DataFrame, rows: DataFrame, mechanics: DataFrame,
                     lines: DataFrame, work: str, with_fact: bool = True, runs: int = 4) -> dict[str, DataFrame]:
    """Process the workbook sheets not processed yet in arrival order, a run of consecutive arrivals at a time.

    Each run merges its sheets' operations into ``work/dim_operation`` (a new version per run, ids stable),
    resolves the fact keys against the dimensions as they stand and appends the fact rows to
    ``work/fact_order/batch=N``. A later call with the same ``work`` goes on from there. The register side
    (staged lines and client ids) is written once and shared by all runs of a call.
    """
    dim, log, batch_no = resume(spark, work, "dim_operation", empty_operation_dim(spark))
    received = sheets.groupBy("workbook").agg(F.max("received_at").alias("received_at"))
    waiting = sheets.select("sheet_id", "workbook", F.unix_micros(F.col("received_at").cast("timestamp")).alias("arrival"))
    if log is not None:
        waiting = waiting.join(log.select("sheet_id"), "sheet_id", "left_anti")
    if with_fact:
        stage_clients(lines).write.mode("overwrite").parquet(f"{work}/_register/staged")
        staged = spark.read.parquet(f"{work}/_register/staged")
        dim_client(staged).write.mode("overwrite").parquet(f"{work}/_register/dim_client")
        clients = spark.read.parquet(f"{work}/_register/dim_client")
    bounds = order_bounds(waiting, "arrival", runs)
    for low, high in zip([None, *bounds], [*bounds, None]):
        run = waiting.filter(_in_range(low, high, "arrival"))
        if batch_no and run.isEmpty():
            continue
        conform_tasks(sheets.join(run.select("sheet_id"), "sheet_id"), rows).write.mode("overwrite").parquet(
            f"{work}/tasks/batch={batch_no:06d}")
        batch = spark.read.parquet(f"{work}/tasks/batch={batch_no:06d}")
        merge_operation_batch(dim, batch, received).write.mode("overwrite").parquet(f"{work}/dim_operation/v{batch_no:06d}")
        dim = spark.read.parquet(f"{work}/dim_operation/v{batch_no:06d}")
        if with_fact:
            fact_order(batch, mechanics, staged, clients, dim.select("id", "name")).write.mode("overwrite").parquet(
                f"{work}/fact_order/batch={batch_no:06d}")
        run.select("sheet_id", "workbook").write.mode("overwrite").parquet(f"{work}/processed/batch={batch_no:06d}")
        batch_no += 1
    out = {"dim_operation": dim}
    if with_fact:
        out["fact_order"] = spark.read.parquet(f"{work}/fact_order").filter(F.col("batch") < batch_no).drop("batch")
    return out


def line_batches(lines: DataFrame, batches: int) -> list[tuple[int | None, int | None]]:
    """``(low, high]`` line_id ranges cutting the register into about ``batches`` batches."""
    qs = sorted(set(int(q) for q in lines.approxQuantile("line_id", [i / batches for i in range(1, batches)], 0.001)))
    bounds = [None, *qs, None]
    return list(zip(bounds[:-1], bounds[1:]))


def _in_range(low: float | None, high: float | None, column: str = "line_id") -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) > low)
    if high is not None:
        cond = cond & (F.col(column) <= high)
    return cond


def unread_lines(lines: DataFrame, log: DataFrame | None) -> DataFrame:
    """The register lines after the last one that an earlier run took."""
    return lines if log is None else lines.filter(F.col("line_id") > log.agg(F.max("last_line")).first()[0])


def log_lines(batch: DataFrame, work: str, batch_no: int) -> None:
    """Note the last line of a batch as processed."""
    batch.agg(F.coalesce(F.max("line_id"), F.lit(0)).alias("last_line")).write.mode("overwrite").parquet(
        f"{work}/processed/batch={batch_no:06d}")


def replay_register(spark: SparkSession, lines: DataFrame, work: str, batches: int = 4) -> DataFrame:
    """Merge the register lines not taken yet into the client dimension batch by batch in line order."""
    dim, log, start = resume(spark, work, "dim_client", empty_client_dim(spark))
    lines = unread_lines(lines, log)
    if start and lines.isEmpty():
        return dim
    for batch_no, (low, high) in enumerate(line_batches(lines, batches), start):
        batch = lines.filter(_in_range(low, high))
        merged, quarantine = merge_client_batch(dim, batch)
        merged.write.mode("overwrite").parquet(f"{work}/dim_client/v{batch_no:06d}")
        quarantine.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_no:06d}")
        dim = spark.read.parquet(f"{work}/dim_client/v{batch_no:06d}")
        log_lines(batch, work, batch_no)
    return dim


def file_runs(lines: DataFrame, runs: int) -> list[tuple[int | None, int | None]]:
    """``(low, high]`` line_id ranges holding the register files in at most ``runs`` runs.

    Files hold consecutive line ids, so a run of consecutive files is one range. Only one
    number per file reaches the driver.
    """
    starts = [r["s"] for r in lines.groupBy("file_name").agg(F.min("line_id").alias("s")).orderBy("s").collect()]
    size = max(1, -(-len(starts) // max(1, runs)))
    cuts = [starts[k] - 1 for k in range(size, len(starts), size)]
    bounds = [None, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:]))


def replay_client_history(spark: SparkSession, lines: DataFrame, work: str, runs: int = 4) -> DataFrame:
    """Merge the register into the licence history file by file, in runs of consecutive files.

    The register is staged once; each run reads its line range from the staged table. Each
    run adds its versions and closes the current versions they follow; every merged history
    is written before the next run reads it, so the lineage stays one run long.
    """
    empty = spark.createDataFrame([], "passport string, license string, valid_from_line bigint, "
                                      "valid_to_line bigint, is_current boolean")
    history, log, start = resume(spark, work, "history", empty)
    lines = unread_lines(lines, log)
    if start and lines.isEmpty():
        return history
    stage_clients(lines).write.mode("overwrite").parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    for batch_no, (low, high) in enumerate(file_runs(lines, runs), start):
        merged = merge_client_history(history, staged.filter(_in_range(low, high)))
        merged.write.mode("overwrite").parquet(f"{work}/history/v{batch_no:06d}")
        history = spark.read.parquet(f"{work}/history/v{batch_no:06d}")
        log_lines(lines.filter(_in_range(low, high)), work, batch_no)
    return history
