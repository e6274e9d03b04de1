"""Mix the sources of a corpus to target weights, repeating no source too often.

Each source gets a share of the mix by its weight, but at most `max_epochs` times its own size. What this
takes away goes to the others by weight, again up to their limits: the shares rise like water in
vessels of different height, and the common level follows from sorted running sums. A source's target then
becomes whole repetitions of all its documents and one more of some, which are the first ones in
the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import set_apart
from depotflow.settings import fresh_dir

#: Bits of the hash below the 4096 ranges whose sizes are added up before the edge is looked for in one.
RANGE_BITS = 51


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a string that joins can use: never null, and empty for none."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add `target` to sources with source_size and weight, one row each: `total` shared out by weight.

    No target exceeds `max_epochs` times source_size. If all reach that, the rest of `total` is left.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy(F.lit(0))
    filled = everything.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.withColumn("limit", limit).withColumns({
        "full": F.coalesce(F.sum("limit").over(filled), F.lit(0.0)),
        "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))})
    level = (total - F.col("full")) / F.col("open")
    ranked = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))  # of the first source that stays below its limit
    return ranked.withColumn("target", F.least("limit", level * F.col("weight"))).drop("limit", "full", "open", "level")


def plan_mix(sized: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """One row for each source of `sized` (source as a key, size, order): how to take its documents.

    source, source_size, target, whole (repetitions of every document) and edge (documents whose order is below
    it are taken once more). The weights go to the sources in the order of their names' characters, null
    last, and repeat. The edge is where the sum of sizes comes nearest to the target.
    """
    ranges = sized.groupBy("source", F.shiftright("order", RANGE_BITS).alias("range")).agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("size").over(up_to) - F.col("size"))
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source") == "", "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * share
    targets = water_fill(sources.withColumn("place", place).withColumn("weight", weight).withColumn("total", total), F.col("total"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs + 1e-12)).withColumn(
        "part", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))).drop("place", "weight", "total")

    cut = ranges.join(targets, "source").where("part > 0 and before <= part and part < before + size").select("source", "range", "before", "part")
    inside = sized.withColumn("range", F.shiftright("order", RANGE_BITS)).join(cut, ["source", "range"])
    inside = inside.groupBy("source", "order", "before", "part").agg(F.sum("size").alias("size"))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("order"))
    taken = through - F.col("size") / 2 <= F.col("part")
    edges = inside.select("source", F.when(taken, F.col("order") + 1).otherwise(F.shiftleft(F.shiftright("order", RANGE_BITS), RANGE_BITS)).alias("edge"))
    return targets.join(edges.groupBy("source").agg(F.max("edge").alias("edge")), "source", "left").select(
        "source", "source_size", "target", "whole", F.coalesce("edge", F.lit(0)).alias("edge"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                seed: int = 0) -> DataFrame:
    """Add size, source_size, target and copies to every document: how often the mix takes it.

    The mix has `share` times the words of all documents. Each source's words, repeats counted, differ from its
    target by half a document at most, unless rows repeat a doc_id. Documents without source are one source;
    null and empty texts have size 0. The same rows give the same mix. Columns of the four names are replaced.
    """
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    added = ["size", "source_size", "target", "copies"]
    sized = docs.select(source_key(F.col("source")).alias("source"), word_count(F.col("text")).alias("size"), order.alias("order"))
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "mixing")
    sized.write.parquet(f"{folder}/sizes")  # the plan reads them several times
    plan = plan_mix(spark.read.parquet(f"{folder}/sizes"), list(weights), share, max_epochs)
    plan.write.parquet(f"{folder}/plan")  # so that Spark knows how small it is
    plan = spark.read.parquet(f"{folder}/plan").select(F.col("source").alias("planned"), "source_size", "target", "whole", "edge")
    kept = docs.drop(*added)
    copies = F.col("whole") + F.when(order < F.col("edge"), 1).otherwise(0)
    return kept.join(plan, source_key(kept["source"]) == plan["planned"], "left").select(
        *[kept[c] for c in kept.columns], word_count(kept["text"]).alias("size"), "source_size", "target", copies.cast("int").alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as `mix_sources` takes it, numbered in `copy` from 1."""
    renamed, own = set_apart(docs, ["doc_id", "text", "source"])
    mixed = mix_sources(renamed, **options).where("copies > 0")
    return mixed.select(*[c for c, name in zip(own, docs.columns) if name != "copy"], F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
