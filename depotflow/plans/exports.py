"""Exports and format conversions that keep every value unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.plans.observations import ENRICHED_COLUMNS
from depotflow.sinks import write_csv, write_json, write_partitioned
from depotflow.sources.files import read_avro, read_exported_csv, read_json_records

# The period type stays in the files too. Its folder name starts with "=", except for null: without it an empty
# text and null would share a folder.
EXPORT_PARTITIONS = ["year", "period_folder"]


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header line and return it read back with the same schema."""
    write_csv(df, path)
    return read_exported_csv(spark, path, df.schema)


def export_partitioned(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Write enriched observations partitioned by year and period type; return the dataset.

    Only the partitions present in ``enriched`` are rewritten, so a dataset built from several
    loads keeps the partitions of the others. A null year or period type gets its own partition.
    """
    write_partitioned(enriched.select(*ENRICHED_COLUMNS, F.concat(F.lit("="), "operiod").alias("period_folder")), path, EXPORT_PARTITIONS)
    return spark.read.schema(enriched.select(*ENRICHED_COLUMNS).schema).option("basePath", path).parquet(path).select(
        *ENRICHED_COLUMNS)


def avro_to_json(spark: SparkSession, avro_path: str, json_path: str) -> DataFrame:
    """Convert Avro container files to JSON Lines and return the records read back.

    Non-ASCII text is written as characters and null fields are written explicitly.
    """
    records = read_avro(spark, avro_path)
    write_json(records, json_path)
    return read_json_records(spark, json_path, records.schema)
