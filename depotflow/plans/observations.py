"""Railway indicator observations: code dictionaries and the enriched observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import parse_timestamp, strip_ws, zero_pad
from depotflow.operators import index_unique, last_wins, null_safe_join, stored, with_file_order
from depotflow.sources.files import read_avro, read_csv, read_json_array, read_xml_rows

ENRICHED_COLUMNS = ["obs_id", "var_key", "road_key", "dor_name", "var_name", "obs_date", "year",
                    "operiod", "fact"]


def road_key(col="dor_id"):
    """Road code as text, zero-padded to three characters after any minus sign."""
    return zero_pad(col, 3)


def var_key(col="var_id"):
    """Indicator code trimmed of white space (inner characters and leading zeros kept)."""
    return strip_ws(col)


def clean_fact(col="fact"):
    """The measure with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def load_road_dictionary(roads: DataFrame) -> DataFrame:
    """Road lookup ``(road_key, name)``: the last row in file order wins; names as stored.

    ``roads`` carries ``_ord``, the stored row position.
    """
    keyed = roads.select(road_key("dor_id").alias("road_key"), "name", "_ord")
    return last_wins(keyed.filter(F.col("road_key").isNotNull()), ["road_key"], ["name"], "_ord")


def load_indicator_dictionary(indicators: DataFrame) -> DataFrame:
    """Indicator lookup ``(var_key, name)``: trimmed code to trimmed name, the last row winning."""
    keyed = indicators.select(var_key("var_id").alias("var_key"), strip_ws("name").alias("name"), "_ord")
    return last_wins(keyed, ["var_key"], ["name"], "_ord")


def load_period_dictionary(periods: DataFrame) -> DataFrame:
    """Period-type records keyed by exact name; the job fails on a repeated name."""
    return index_unique(periods.select("name", "description", "months", "cumulative"), "name")


def enrich_observations(obs: DataFrame, roads: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every observation with normalised codes, road and indicator names and calendar year.

    ``roads`` and ``indicators`` are the lookups from load_road_dictionary and
    load_indicator_dictionary; each is written once, so that Spark knows its size.
    """
    base = obs.select(
        "obs_id", var_key("var_id").alias("var_key"), road_key("dor_id").alias("road_key"),
        "obs_date", F.year("obs_date").alias("year"), "operiod", clean_fact("fact").alias("fact"))
    r = roads.select(F.col("road_key").alias("_rk"), F.col("name").alias("dor_name"))
    i = indicators.select(F.col("var_key").alias("_vk"), F.col("name").alias("var_name"))
    with_road = null_safe_join(base, stored(r.filter(F.col("_rk").isNotNull())), [("road_key", "_rk")])
    with_var = null_safe_join(with_road, stored(i.filter(F.col("_vk").isNotNull())), [("var_key", "_vk")])
    return with_var.select(*ENRICHED_COLUMNS)


def delivered_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The indicator lookup from an XML file with one ``<row>`` element per entry."""
    return load_indicator_dictionary(with_file_order(read_xml_rows(spark, path, "row", "var_id string, name string")))


def ingest_dictionaries(spark: SparkSession, roads_avro: str, roads_json: str, indicators_xml: str,
                        periods_csv: str) -> DataFrame:
    """All dictionaries from the files they arrive in, one row per ``source`` and ``code``.

    The later entry of a file wins; a period name that occurs twice stops the job. ``months`` and
    ``cumulative`` are known for periods only.
    """
    def entries(source: str, found: DataFrame, code: str, name: str = "name") -> DataFrame:
        extra = [F.col(c) if c in found.columns else F.lit(None).cast(kind).alias(c)
                 for c, kind in (("months", "int"), ("cumulative", "boolean"))]
        return found.select(F.lit(source).alias("source"), F.col(code).alias("code"), F.col(name).alias("name"), *extra)

    json = read_json_array(spark, roads_json, "dor_id bigint, name string")
    periods = read_csv(spark, periods_csv, "name string, description string, months int, cumulative boolean")
    return (entries("roads_avro", load_road_dictionary(with_file_order(read_avro(spark, roads_avro))), "road_key")
            .unionByName(entries("roads_json", load_road_dictionary(with_file_order(json)), "road_key"))
            .unionByName(entries("indicators", delivered_indicators(spark, indicators_xml), "var_key"))
            .unionByName(entries("periods", load_period_dictionary(periods), "name", "description")))


def ingest_observations(spark: SparkSession, measurements: str, roads_avro: str, indicators_xml: str) -> DataFrame:
    """Enriched observations from delivered files: Parquet measurements whose ``obs_date`` is text, and the
    road (Avro) and indicator (XML) dictionaries. A date text that names no valid time stops the job."""
    obs = spark.read.parquet(measurements).withColumn("obs_date", parse_timestamp("obs_date"))
    return enrich_observations(obs, load_road_dictionary(with_file_order(read_avro(spark, roads_avro))),
                               delivered_indicators(spark, indicators_xml))
