"""Learned jobs: a repair-price model and client segments.

The price model is a back-off median model: the predicted price of a task is the median
training price of the finest feature group (operation, hours, maker, model, ...) that holds
enough training rows, falling back to coarser groups. Medians minimise absolute error, and
the chain of groups is chosen by the mean absolute error on a validation part of the training
rows, the operation-median chain being one of the candidates. Fitting is a handful of grouped
aggregations; prediction is a chain of lookups.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import parse_hours, parse_work_date

# Candidate back-off chains, finest group first; every chain ends with the operation alone and
# then all rows.
CHAINS: tuple[tuple[tuple[str, ...], ...], ...] = (
    (("operation",), ()),
    (("operation", "hours_key"), ("operation",), ()),
    (("operation", "manufacturer"), ("operation",), ()),
    (("operation", "hours_key", "manufacturer"), ("operation", "hours_key"), ("operation",), ()),
    (("operation", "hours_key", "manufacturer", "model"), ("operation", "hours_key", "manufacturer"),
     ("operation", "hours_key"), ("operation",), ()),
    (("operation", "work_day"), ("operation",), ()),
    (("operation", "work_month"), ("operation",), ()),
)
MIN_GROUP_ROWS = 3
# A finer chain replaces the operation medians only when it cuts the validation error by this share.
MIN_GAIN = 0.01
FEATURES = ["operation", "hours_key", "manufacturer", "model", "manufacture_year", "work_month", "work_day"]


def price_features(tasks: DataFrame) -> DataFrame:
    """The model's inputs: ``row_id``, the feature columns and the price (the label)."""
    return tasks.select(
        "row_id", "operation", parse_hours("number_of_hours").cast("string").alias("hours_key"),
        "manufacturer", "model", "manufacture_year",
        F.date_format(parse_work_date("date"), "yyyy-MM").alias("work_month"),
        F.coalesce(parse_work_date("date").cast("string"), F.col("date")).alias("work_day"),
        F.col("price_of_repair").cast("double").alias("price"))


def _medians(train: DataFrame, level: Sequence[str], min_rows: int) -> DataFrame:
    g = train.groupBy(*level) if level else train.groupBy()
    out = g.agg(F.percentile_approx("price", 0.5, 100_000).cast("double").alias("median"),
                F.count(F.lit(1)).alias("n"))
    return out.filter(F.col("n") >= min_rows)


@dataclass
class PriceModel:
    """A fitted back-off chain: one median table per level, finest first."""

    chain: tuple[tuple[str, ...], ...]
    tables: list[DataFrame]

    @classmethod
    def fit(cls, train: DataFrame, chain: tuple[tuple[str, ...], ...]) -> "PriceModel":
        # Levels finer than the operation need MIN_GROUP_ROWS rows; the operation level and the
        # overall median use every group, as the operation-median baseline does.
        return cls(chain, [_medians(train, level, MIN_GROUP_ROWS if len(level) > 1 else 1) for level in chain])

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``predicted_price`` from the finest level that has a median."""
        out = rows
        picks = []
        for i, (level, table) in enumerate(zip(self.chain, self.tables)):
            t = table.select(*[F.col(c).alias(f"_l{i}_{c}") for c in level], F.col("median").alias(f"_m{i}"))
            if level:
                cond = None
                for c in level:
                    e = out[c].eqNullSafe(t[f"_l{i}_{c}"])
                    cond = e if cond is None else cond & e
                out = out.join(t, cond, "left")
                picks.append(F.col(f"_m{i}"))
            else:
                # The overall median is one number (null without training rows).
                overall = t.first()
                picks.append(F.lit(overall[f"_m{i}"] if overall is not None else None).cast("double"))
        keep = [c for c in out.columns if not c.startswith("_l") and not c.startswith("_m")]
        return out.select(*keep, F.coalesce(*picks).alias("predicted_price"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the median tables and the chain under ``path``."""
        for i, table in enumerate(self.tables):
            table.write.mode("overwrite").parquet(f"{path}/level_{i}")
        spark.createDataFrame([(json.dumps([list(level) for level in self.chain]),)], "chain string") \
            .write.mode("overwrite").json(f"{path}/chain")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        chain = tuple(tuple(level) for level in json.loads(spark.read.json(f"{path}/chain").first()["chain"]))
        return cls(chain, [spark.read.parquet(f"{path}/level_{i}") for i in range(len(chain))])


def _mae(model: PriceModel, rows: DataFrame) -> float:
    scored = model.predict(rows)
    return scored.agg(F.avg(F.abs(F.col("predicted_price") - F.col("price")))).first()[0]


def held_out(row_id) -> "F.Column":
    """Rows kept out of training: row ids divisible by 5."""
    return F.col(row_id) % 5 == 0


def train_price_model(features: DataFrame) -> PriceModel:
    """Choose the chain with the lowest validation error, then fit it on all training rows."""
    train = features.filter(~held_out("row_id") & F.col("price").isNotNull())
    validate = F.xxhash64("row_id") % 4 == 0
    fit_part, check_part = train.filter(~validate), train.filter(validate)
    errors = [(_mae(PriceModel.fit(fit_part, chain), check_part) or 0.0, i) for i, chain in enumerate(CHAINS)]
    baseline = errors[0][0]
    best_error, best = min(errors)
    if best_error > baseline * (1 - MIN_GAIN):
        best = 0
    return PriceModel.fit(train, CHAINS[best])


def repair_price_model(spark: SparkSession, tasks: DataFrame, work: str) -> DataFrame:
    """Fit the price model, save it to ``work/model`` and predict every task with an operation.

    The features are written once to ``work/features``: choosing the chain fits and scores
    every candidate over them.
    """
    price_features(tasks.filter(F.col("operation").isNotNull())).write.mode("overwrite").parquet(
        f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    train_price_model(features).save(spark, f"{work}/model")
    model = PriceModel.load(spark, f"{work}/model")
    return model.predict(features).select("row_id", "predicted_price")


def client_segments(spend: DataFrame, work: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster clients by spend, visits and cars with k-means on standardised log features.

    ``spend`` is client_spend_summary. The features are written once to ``work/features``
    (fitting passes over them several times, and ``spend`` comes from the whole order fact);
    the fitted pipeline is saved to ``work/model``.
    """
    spark = spend.sparkSession
    (spend.select("client_id", "tasks", "cars", "spend",
                  F.log1p("spend").alias("_s"), F.log1p("tasks").alias("_t"), F.log1p("cars").alias("_c"))
     .write.mode("overwrite").parquet(f"{work}/features"))
    feats = spark.read.parquet(f"{work}/features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_s", "_t", "_c"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed)])
    pipeline.fit(feats).write().overwrite().save(f"{work}/model")
    scored = PipelineModel.load(f"{work}/model").transform(feats)
    return scored.select("client_id", F.col("segment").cast("int"), "tasks", "cars", "spend")
