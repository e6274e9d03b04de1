"""Streaming ingest of task workbooks: each arriving row is conformed once and appended.

A workbook file holds all sheets and rows of one workbook (the decoded workbook: one row per
data row with its sheet's attributes). Files are read oldest first; each batch appends its
workbooks to ``batch_id=N`` of the task table, replacing only that partition, so a batch
replayed after a restart appends nothing twice. Rows are told apart by their ids, so a workbook may
arrive in several files, and again later or in the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.plans.conform import TASK_COLUMNS, conform_tasks
from depotflow.sources.tables import read_if_present
from depotflow.streaming.observations import _run, write_batch

WORKBOOK_SCHEMA = ("sheet_id bigint, workbook string, sheet_pos int, sheet_name string, headers array<string>, "
                   "received_at timestamp_ntz, row_id bigint, row_no int, cells array<string>")


def workbook_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Task rows with their sheet attributes: the layout of one decoded workbook file."""
    return rows.join(sheets, "sheet_id").select(*[c.split(" ")[0] for c in WORKBOOK_SCHEMA.split(", ")])


def conform_workbooks(batch: DataFrame) -> DataFrame:
    """conform_tasks over decoded workbook rows."""
    sheets = batch.select("sheet_id", "workbook", "sheet_pos", "sheet_name", "headers").dropDuplicates(["sheet_id"])
    rows = batch.select("row_id", "sheet_id", "row_no", "cells")
    return conform_tasks(sheets, rows)


def start_workbook_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int = 1, wait: bool = True) -> StreamingQuery:
    """Append the tasks of every arriving workbook file to ``table/tasks``."""
    stream = spark.readStream.schema(WORKBOOK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["row_id"])
        done = read_if_present(spark, f"{table}/tasks")
        if done is not None:
            batch = batch.join(done.filter(F.col("batch_id") < batch_id).select("row_id"), "row_id", "left_anti")
        write_batch(conform_workbooks(batch).select(*TASK_COLUMNS), f"{table}/tasks", batch_id)

    query = (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def ingested_tasks(spark: SparkSession, table: str) -> DataFrame:
    """The task table built so far."""
    return spark.read.parquet(f"{table}/tasks").select(*TASK_COLUMNS)
