"""Turn a folder of raw documents into a training mix, one stage after the other.

Each stage takes the documents that the one before it kept. Their order puts the cheap filter first, and
weighs the sources last, when their final sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm.decontamination import drop_contaminated
from depotflow.llm.mixing import take_mix
from depotflow.llm.quality_rules import keep_good
from depotflow.llm.secret_scan import mask_live_secrets
from depotflow.llm.shingle_join import keep_one_of_each
from depotflow.settings import fresh_dir
from depotflow.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike running text."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live, judged by all documents, as copies of an example are gone by now."""
    return mask_live_secrets(docs, corpus=read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share; `copy` numbers the repetitions."""
    return take_mix(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the mix."""
    folder = fresh_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
