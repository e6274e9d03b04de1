"""The corpus jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.decontamination import mark_benchmark_words
from depotflow.llm.language_model import score_documents
from depotflow.llm.mixing import mix_sources
from depotflow.llm.page_text import extract_text
from depotflow.llm.personal_data import find_personal_data
from depotflow.llm.quality_rules import judge_quality
from depotflow.llm.secret_scan import scan_secrets
from depotflow.llm.sequence_packing import cut_documents, pack_pieces
from depotflow.llm.shingle_join import similar_documents
from depotflow.llm.token_counts import count_tokens
from depotflow.llm.web_archive import read_records, write_archive
from depotflow.settings import fresh_dir
from depotflow.sources import read_table


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, root, "pages"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents")).drop("masked")


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE of the folder `tokenizers` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), path).drop("text")


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar texts to which every document belongs."""
    return similar_documents(read_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model of all others."""
    return score_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, and list the records that the archive then holds."""
    folder = fresh_dir(spark, "web_archive")
    write_archive(read_table(spark, root, "pages"), folder)
    return read_records(spark, folder)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in every document; each source is an owner."""
    return scan_secrets(read_table(spark, root, "documents"))


def benchmark_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    marked = mark_benchmark_words(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, root, "documents").select("doc_id", "lang", "text")).drop("lang", "text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats counted."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens; tokenizer as in `token_counts`."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(read_table(spark, root, "documents"), path)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
