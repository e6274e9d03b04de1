"""Streaming jobs over observation files as they arrive.

Each job reads a folder of Parquet files with the observation schema as a stream (files are
taken oldest first, so arrival order follows the feed) and writes through ``foreachBatch``.
Every batch writes its own ``batch_id=N`` partition with dynamic partition overwrite: a batch
replayed after a restart replaces exactly what its failed attempt may have left, so replays
change nothing. Progress is kept in the stream's checkpoint folder, so a restart resumes after
the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depotflow.operators import running_aggregate
from depotflow.plans.indicators import current_values_table, observation_versions
from depotflow.plans.observations import enrich_observations
from depotflow.sources.tables import read_if_present

OBSERVATION_SCHEMA = ("obs_id bigint, var_id string, dor_id bigint, obs_date timestamp_ntz, operiod string, "
                      "fact double, received_at timestamp_ntz")


def observation_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Observation files under ``source`` as a stream, ``files_per_batch`` files per batch; None takes all new ones."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to ``path/batch_id=<id>``, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches at ``path`` with their ``batch_id``; an empty table where no batch had rows."""
    schema = f"{schema}, batch_id bigint"
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def start_observation_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                             files_per_batch: int | None = 1, wait: bool = True) -> StreamingQuery:
    """Keep the current-values table of measurements up to date as observation files arrive.

    Each batch is merged into the table, which rewrites only what the batch touches.
    """
    versions = observation_versions(observation_stream(spark, source, files_per_batch))
    current = current_values_table(spark, table)
    query = (versions.writeStream.foreachBatch(current.merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def current_values(spark: SparkSession, table: str) -> DataFrame:
    """The current-values table: per natural key the version with the largest ``obs_id``."""
    return current_values_table(spark, table).read()


def start_yearly_totals(spark: SparkSession, source: str, roads: DataFrame, indicators: DataFrame, table: str,
                        checkpoint: str, files_per_batch: int | None = 1, wait: bool = True) -> StreamingQuery:
    """Yearly totals per (indicator, road code, period type, year), updated as rows arrive.

    The running counts and sums are Spark's checkpointed aggregation state, so a restart neither
    loses nor double-counts rows; no row is dropped for lateness. Each batch writes the groups it
    changed; yearly_totals resolves the latest update of every group.
    """
    enriched = enrich_observations(observation_stream(spark, source, files_per_batch), roads, indicators)
    keys = ["var_key", "road_key", "operiod", "year"]
    rows = enriched.filter(F.col("var_key").isNotNull() & F.col("road_key").isNotNull()
                           & F.col("operiod").isNotNull() & F.col("year").isNotNull())
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.sum("fact").alias("fact_sum"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table}/updates", batch_id)

    query = (totals.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def yearly_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest published totals of every group."""
    updates = read_batches(spark, f"{table}/updates", "var_key string, road_key string, operiod string, year int, row_count bigint, fact_sum double")
    keys = ["var_key", "road_key", "operiod", "year"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct("row_count", "fact_sum"), "batch_id").alias("_t"))
    return latest.select(*keys, "_t.row_count", "_t.fact_sum")


def _previous_batches_max(spark: SparkSession, state: str, batch_id: int):
    """Largest observation date of all earlier batches as ISO text, or None."""
    log = read_if_present(spark, state)
    if log is None:
        return None
    row = log.filter(F.col("batch_id") < batch_id).agg(F.max("max_obs_date").cast("string")).first()
    return row[0] if row else None


def start_late_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                          allowed_lateness_days: int = 365, files_per_batch: int | None = 1,
                          wait: bool = True) -> StreamingQuery:
    """Route observations far behind the newest observation date seen so far to a quarantine.

    A row's watermark is the largest ``obs_date`` of all rows with a smaller ``obs_id`` minus
    the allowed lateness. Batches must arrive in ``obs_id`` order; the files of one batch may hold its rows in any
    order. The largest date of every batch
    is logged under ``out/state``, so the watermark survives a restart. Late rows go to
    ``out/quarantine``; the others pass unchanged to ``out/on_time``.
    """
    lateness = dt.timedelta(days=allowed_lateness_days)
    stream = observation_stream(spark, source, files_per_batch)

    def route(batch: DataFrame, batch_id: int) -> None:
        prior = _previous_batches_max(spark, f"{out}/state", batch_id)
        seen = running_aggregate(batch, [], "obs_id", "obs_date", "_seen", how="max", exclusive=True)
        newest = F.greatest(F.col("_seen"), F.lit(prior).cast("timestamp_ntz")) if prior else F.col("_seen")
        marked = seen.withColumn("watermark", newest - F.lit(lateness))
        late = F.col("obs_date").isNotNull() & F.coalesce(F.col("obs_date") < F.col("watermark"), F.lit(False))
        marked = marked.withColumn("_late", late)
        marked.persist()
        write_batch(marked.filter("_late").select("obs_id", "obs_date", "received_at", "watermark"),
                    f"{out}/quarantine", batch_id)
        write_batch(marked.filter(~F.col("_late")).drop("_seen", "watermark", "_late"), f"{out}/on_time", batch_id)
        write_batch(batch.agg(F.max("obs_date").alias("max_obs_date")), f"{out}/state", batch_id)
        marked.unpersist()

    query = (stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The late observations routed so far."""
    return read_batches(spark, f"{out}/quarantine", "obs_id bigint, obs_date timestamp_ntz, received_at timestamp_ntz, "
                                                    "watermark timestamp_ntz").drop("batch_id")
