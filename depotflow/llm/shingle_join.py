"""Groups of documents that share most of their word n-grams.

Documents and their distinct n-grams (shingles) form a sparse 0/1 matrix, and the product of the
matrix with its transpose counts the shingles of every pair. Two documents are linked when the
Jaccard similarity of their sets reaches a threshold. Multiplying the whole matrix would compare
every pair that shares a stock phrase, so rows and columns that cannot give a link go first:

1. A linked document has at most `(1 - threshold) * size` shingles that its partner lacks. Whoever has
   more shingles that no other set has leaves. A look at a fixed share of all shingles is enough
   for that, and it removes nearly all documents, those with only equal copies included.
2. By the same bound, two linked documents share one of their rarest shingles. Documents that share
   one form families, and only rows of one family are multiplied.
3. Each family is multiplied in blocks of rows. A task adds up the overlap counts of two blocks,
   drops the pairs below the bound that their sizes give, and returns a spanning forest of the links.

Equal sets are one row of the matrix, however many documents have them. The result is exact but for
collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import set_apart
from depotflow.llm.words import Words, find_words, mix, ngrams, pieces
from depotflow.operators.graph import connected_components
from depotflow.settings import fresh_dir

#: Share of all shingles, chosen by hash, that the first step looks at.
FIRST_SHARE = 0.36
#: Size of the bitmap that marks the documents left by the first step: 8 MB, however many there are.
MARK_BITS = 1 << 26
#: Shingles of one block of rows; two blocks meet in a task.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(words: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct shingles of each text, sorted by both.

    A text of fewer than `size` words has all its words as its only shingle.
    """
    first, hashes = ngrams(words, size)
    rows = words.row[first]
    counts = np.bincount(words.row, minlength=texts)
    for few in range(1, size):
        if (counts == few).any():
            first, short = ngrams(words, few)
            whole = counts[words.row[first]] == few
            rows, hashes = np.append(rows, words.row[first][whole]), np.append(hashes, short[whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def set_ids(rows: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A hash of each text's set of shingles; 0 for texts without words."""
    totals = np.zeros(texts, np.uint64)
    filled = np.flatnonzero(np.diff(rows, prepend=-1))
    if len(rows):
        totals[rows[filled]] = mix(np.add.reduceat(mix(hashes), filled))
    return totals.view(np.int64)


def _lists(rows: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def hashed_sets(docs: DataFrame, size: int, share: float) -> DataFrame:
    """doc_id, text_id, set_id, n_shingles and the shingles whose hash lies in the first `share` of all hashes."""
    bound = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            count = batch.num_rows
            rows, hashes = shingle_sets(find_words(batch.column("text")), count, size)
            low = hashes <= bound
            columns = [batch.column("doc_id"), batch.column("text_id"), pa.array(set_ids(rows, hashes, count)),
                       pa.array(np.bincount(rows, minlength=count)), _lists(rows[low], hashes[low], count)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_id", "set_id", "n_shingles", "shingles"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        hash_texts, "doc_id long, text_id long, set_id long, n_shingles long, shingles array<long>")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `wanted`, and some more: the more, the fuller the bitmap is.

    Only the bitmap travels, so no text is moved to find them.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS)) + 1
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == marks["bucket"])
    return found.where(F.getbit(byte, bit % 8) == 1).select(*docs.columns)

def _links_of_blocks(threshold: float):
    """A function that multiplies the rows of one pair of blocks and returns a forest of their links."""

    def multiply(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        lists = table["shingles"].combine_chunks()
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        columns = lists.flatten().to_numpy()
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        order = np.argsort(columns, kind="stable")
        new = np.diff(columns[order], prepend=columns[order[:1]] - 1) != 0
        first = np.append(np.flatnonzero(new), len(columns))
        column_of = np.empty(len(columns), np.int64)
        column_of[order] = np.cumsum(new) - 1
        members = rows[order]
        parent = np.arange(len(ids))

        def root(row: int) -> int:
            while parent[row] != row:
                parent[row] = parent[parent[row]]
                row = parent[row]
            return row

        for row in range(1, len(ids)):
            own = column_of[starts[row] : starts[row + 1]]
            own = own[first[own + 1] - first[own] > 1]
            lengths = first[own + 1] - first[own]
            places = np.arange(lengths.sum()) + np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths)
            overlap = np.bincount(members[places], minlength=row)[:row]
            for other in np.flatnonzero(overlap * (1 + threshold) >= threshold * (sizes[:row] + sizes[row]) - 1e-6):
                parent[root(other)] = root(row)
        roots = np.array([root(row) for row in range(len(ids))])
        linked = roots != np.arange(len(ids))
        return pa.table({"src": ids[linked], "dst": ids[roots[linked]]})

    return multiply


def linked_sets(sets: DataFrame, threshold: float, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (src, dst) that connect all sets whose similarity reaches `threshold`.

    `sets` has one row for each set_id, with n_shingles and all its shingles. It is read several times,
    so it should be a written table.
    """
    spark = sets.sparkSession
    entries = sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    by_set = Window.partitionBy("set_id")
    lacking = F.floor(F.col("n_shingles") * (1 - threshold) + 1e-9)
    rarest = (
        entries.join(shared, "shingle")
        .withColumn("place", F.row_number().over(by_set.orderBy("sets", "shingle")))
        .withColumn("alone", F.col("n_shingles") - F.count("*").over(by_set))
        .where(F.col("place") + F.col("alone") <= lacking + 1)
        .select("set_id", "shingle")
    )
    leading = f"{fresh_dir(spark, 'shingle_join')}/rarest"
    rarest.write.parquet(leading)
    rarest = spark.read.parquet(leading)
    hubs = rarest.groupBy("shingle").agg(F.min("set_id").alias("dst"))
    near = rarest.join(hubs, "shingle").where("set_id != dst").select(F.col("set_id").alias("src"), "dst").distinct()
    nodes = near.select(F.explode(F.array("src", "dst")).alias("node"))
    families = connected_components(nodes, near).select(F.col("node").alias("set_id"), F.col("component").alias("family"))

    members = sets.join(families, "set_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    paired = members.join(blocks, "family").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("family", "low", "high", "set_id", "n_shingles", "shingles")
        .groupBy("family", "low", "high")
        .applyInArrow(_links_of_blocks(threshold), "src long, dst long")
    )


def _grouped(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The group of every document, whatever its doc_id: doc_id, text_id, n_shingles, group."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shingle_join")
    hashed_sets(docs, size, FIRST_SHARE).write.parquet(f"{folder}/documents")
    hashed = spark.read.parquet(f"{folder}/documents")
    named = hashed.select("doc_id", "text_id", "set_id", "n_shingles")

    alone = (
        hashed.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
        .groupBy("set_id").agg(F.count("*").alias("alone"))
    )
    distinct = named.where("n_shingles > 0").groupBy("set_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
    lacking = F.floor(F.col("n_shingles") * (1 - threshold) + 1e-9)
    candidates = distinct.join(alone, "set_id", "left").where(F.coalesce("alone", F.lit(0)) <= lacking)
    candidates.select("doc_id", "set_id").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    (
        hashed_sets(_marked(docs.select("doc_id", "text"), candidates), size, 1.0).where("n_shingles > 0")
        .join(candidates.select("set_id"), "set_id", "left_semi")
        .groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
        .write.parquet(f"{folder}/sets")
    )
    links = linked_sets(spark.read.parquet(f"{folder}/sets"), threshold)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(nodes, links).select(F.col("node").alias("set_id"), "component")

    return named.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.75) -> DataFrame:
    """Give every document the smallest doc_id of its group: doc_id, n_shingles, component_id, text_id.

    Words are split at white space, and A-Z count as a-z. Two documents are linked when the
    Jaccard similarity of their sets of `size`-word shingles is `threshold` or more; a group holds
    what links connect. Documents with fewer words have one shingle of all their words. Documents
    without words, null texts included, are linked with nothing and have n_shingles 0. Repeated
    rows give repeated results, rows with a null doc_id have a group but never name it, and an empty
    table gives an empty result. `text_id` is a hash of the text. Other columns of `docs` are ignored.
    """
    grouped = _grouped(docs, size, threshold)
    smallest = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"), "text_id")


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.75) -> DataFrame:
    """One document of every group of similar ones, with its own columns: the first by doc_id and hash of the text.

    Documents without words are kept, but of rows that repeat both doc_id and text one is left.
    """
    groups = _grouped(docs, size, threshold).withColumn("own", F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_id")))
    first = groups.groupBy(F.when(F.col("n_shingles") > 0, F.col("group")), "own").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_id").alias("kept_text")).distinct()
    renamed, own = set_apart(docs, ["doc_id", "text"])
    renamed = renamed.withColumn("text_id", F.xxhash64("text"))
    same = renamed["doc_id"].eqNullSafe(kept["kept_id"]) & (renamed["text_id"] == kept["kept_text"])
    return renamed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_id"]).select(*own)
