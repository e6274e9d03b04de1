"""Find credentials in texts and tell those of one owner from examples that everyone copies.

A string of the right form is often no secret: documentation is full of sample keys. What sets the two
apart is who has them. Each candidate value is counted by the documents and owners in which it occurs
anywhere in the corpus, and only values that few documents of few owners have, and that look random, count
as live. Values are told apart by their digests; none is written out in plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.settings import fresh_dir

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of candidate: pattern, whose group 1 is the value, and the fewest characters of a value.
PATTERNS = {"assign": (_ASSIGNED, 8), "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}
KINDS = [*PATTERNS, "live"]

#: A value that so many owners have is an example.
EXAMPLE_OWNERS = 3
#: So is one in so many documents, whoever owns them.
EXAMPLE_DOCUMENTS = 20
#: Distinct characters that a live value has at least.
LIVE_CHARACTERS = 8


def _matches(kind: str, pattern: str) -> Column:
    """Length of the text before each match since the last one, length of the match, and its value."""
    lengths = lambda texts: F.transform(texts, F.length)
    before = lengths(F.split("text", pattern, -1))
    whole = lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(1))
    return F.transform(F.arrays_zip(before.alias("before"), whole.alias("whole"), values.alias("value")), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["before"].alias("before"), x["whole"].alias("whole"), x["value"].alias("value")))


def find_candidates(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Every string of the form of a secret: doc_id, text_id, owner, kind, first, last, size, random, digest.

    `first` and `last` bound the match in characters, the last one excluded; its value is the last `size` of them.
    `digest` is the first half of the value's SHA-256, and `random` tells whether the value looks random. Matches of
    a kind don't overlap, and a match with too short a value is dropped without a second try inside it.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col(owner).alias("owner"), "text")
    found = None
    for kind, (pattern, fewest) in PATTERNS.items():
        # A text without a long enough value has nothing to find, which one search settles.
        own = read.where(F.col("text").rlike(f"{pattern[:-2]}{{{fewest - 4 * (kind == 'access')},}})"))
        own = own.select("doc_id", "text_id", "owner", F.posexplode(_matches(kind, pattern)).alias("place", "match"))
        found = own if found is None else found.unionByName(own)
    fewest = F.create_map(*[F.lit(x) for kind, (_, n) in PATTERNS.items() for x in (kind, n)])
    found = found.select("doc_id", "text_id", "owner", "place", "match.*").withColumn("size", F.length("value"))
    value = F.when(F.col("size") >= fewest[F.col("kind")], F.col("value"))
    characters = F.size(F.array_distinct(F.split(value, "")))
    rows = found.withColumns({
        "digest": F.unhex(F.substring(F.sha2(value, 256), 1, 32)),
        "random": (characters >= LIVE_CHARACTERS) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")}).drop("value").distinct()
    so_far = Window.partitionBy("doc_id", "text_id", "owner", "kind").orderBy("place")
    last = F.sum(F.col("before") + F.coalesce("whole", F.lit(0))).over(so_far)
    return rows.withColumn("last", last).where(F.col("digest").isNotNull()).select(
        "doc_id", "text_id", "owner", "kind", (F.col("last") - F.col("whole")).alias("first"), "last", "size", "random", "digest")


def live_values(candidates: DataFrame) -> DataFrame:
    """The values that look random and that few documents of few owners have: digest, documents, owners."""
    by_document = candidates.where("random").select("digest", "owner", "doc_id", "text_id").distinct()
    by_owner = by_document.groupBy("digest", "owner").agg(F.count("*").alias("documents"))
    by_value = by_owner.groupBy("digest").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))
    return by_value.where((F.col("owners") < EXAMPLE_OWNERS) & (F.col("documents") < EXAMPLE_DOCUMENTS))


def _written(table: DataFrame, name: str) -> DataFrame:
    """`table`, written and read again: it is used more than once, or its size decides on a join."""
    path = f"{fresh_dir(table.sparkSession, 'secret_scan')}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex, n_live, base_sha256, spans.

    `spans` lists kind:first:last of all matches, by place and then kind, joined by commas; live values have a
    span of their own besides that of their match. base_sha256 is the SHA-256 of the list without these. Documents
    without an owner share one. Null and empty texts have no spans. Each row of `docs` gives one row.
    """
    candidates = _written(find_candidates(docs, owner), "candidates")
    live = candidates.join(live_values(candidates), "digest", "left_semi").select(
        "doc_id", "text_id", "owner", F.lit("live").alias("kind"), (F.col("last") - F.col("size")).alias("first"), "last").distinct()
    rank = F.create_map(*[F.lit(x) for place, kind in enumerate(KINDS) for x in (kind, place)])
    spans = candidates.drop("size", "random", "digest").unionByName(live)
    found = spans.groupBy("doc_id", "text_id", "owner").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS],
        F.array_sort(F.collect_list(F.struct("first", rank[F.col("kind")].alias("rank"), "kind", "last"))).alias("found"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])))
    found = found.select(
        F.col("doc_id").alias("found_id"), F.col("text_id").alias("found_text"), F.col("owner").alias("found_owner"), *[f"n_{kind}" for kind in KINDS],
        listed(F.filter("found", lambda x: x["kind"] != "live")).alias("base"), listed(F.col("found")).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col(owner).alias("owner"))
    same = rows["doc_id"].eqNullSafe(found["found_id"]) & (rows["text_id"] == found["found_text"]) & rows["owner"].eqNullSafe(found["found_owner"])
    return rows.join(found, same, "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def mask_live_secrets(docs: DataFrame, owner: str = "source", mask: str = "[secret]", corpus: DataFrame | None = None) -> DataFrame:
    """The documents with each live value in their texts replaced by `mask`, and all else as it was.

    If `docs` are what is left of a larger `corpus`, its documents and owners count too. An example that many
    copied is then still known as one after the copies are gone.
    """
    candidates = _written(find_candidates(docs, owner), "candidates")
    known = candidates if corpus is None else candidates.unionByName(find_candidates(corpus, owner))
    live = candidates.join(live_values(known), "digest", "left_semi").groupBy("doc_id", "text_id").agg(
        F.sort_array(F.collect_set(F.struct("size", (F.col("last") - F.col("size") + 1).cast("int").alias("start"))), asc=False).alias("places"))
    live = _written(live, "live")
    same = docs["doc_id"].eqNullSafe(live["doc_id"]) & (F.xxhash64(docs["text"]) == live["text_id"])
    # longest first, so that no value is broken up by another inside it
    values = F.array_distinct(F.transform(live["places"], lambda x: F.substring(docs["text"], x["start"], x["size"])))
    text = F.when(live["places"].isNull(), docs["text"]).otherwise(
        F.aggregate(values, docs["text"], lambda text, value: F.replace(text, value, F.lit(mask))))
    return docs.join(live, same, "left").select(*[(text if c == "text" else docs[c]).alias(c) for c in docs.columns])
