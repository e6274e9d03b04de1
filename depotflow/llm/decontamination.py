"""Find and remove passages of benchmark items in training documents.

The word windows of the benchmark are the small side: they are broadcast as a hash set, and each
document is read once against them. What the hashes find is verified by its words. A benchmark of
more than `BROADCAST_WINDOWS` windows is taken in blocks, one reading of the documents for each, so
that no broadcast grows with it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import keep_where, set_apart
from depotflow.llm.words import ALPHANUMERIC, Words, find_words, ngrams, pieces
from depotflow.settings import fresh_dir

#: Windows of benchmark items that are broadcast at once, about 20 MB.
BROADCAST_WINDOWS = 100_000
_MARKS = 1 << 24
#: The words that `find_words` finds with `ALPHANUMERIC`, before A-Z are made small.
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def _spelled(words: Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(first, first + size))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The distinct word windows with their items: size, hash, words, items.

    An item with fewer than `size` words, but not none, is one window. Items without id are not listed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 200_000):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            counts = np.minimum(np.bincount(words.row, minlength=batch.num_rows), size)
            ids, found = batch.column("item_id").to_pylist(), []
            for length in np.unique(counts[counts > 0]).tolist():
                found += [
                    {"item_id": ids[words.row[at]], "size": length, "hash": value, "words": _spelled(words, at, length)}
                    for at, value in zip(*(x.tolist() for x in ngrams(words, length)))
                    if counts[words.row[at]] == length
                ]
            for row in found:
                row["hash"] -= (row["hash"] >> 63) << 64
            yield pa.RecordBatch.from_pylist(found, pa.schema(
                [("item_id", pa.string()), ("size", pa.int32()), ("hash", pa.int64()), ("words", pa.binary())]))

    cells = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item_id string, size int, hash long, words binary")
    return cells.groupBy("size", "hash", "words").agg(F.collect_set("item_id").alias("items"))


def _scanner(windows):
    """A function that adds what it finds of the broadcast windows to batches of documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = {}
        for size, (hashes, items) in windows.value.items():
            marked[size] = marks, _ = np.zeros(_MARKS, bool), items
            marks[hashes & (_MARKS - 1)] = True
        for batch in pieces(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            spans = [[(x["first"], x["last"]) for x in row] for row in batch.column("spans").to_pylist()]
            found = [set(row) for row in batch.column("items").to_pylist()]
            begins = np.searchsorted(words.row, np.arange(batch.num_rows)).tolist()
            for size, (marks, items) in marked.items():
                first, hashes = ngrams(words, size)
                for at in first[marks[hashes & np.uint64(_MARKS - 1)]].tolist():
                    if (owners := items.get(_spelled(words, at, size))) is not None:
                        row = words.row[at]
                        spans[row].append((at - begins[row], at - begins[row] + size))
                        found[row].update(owners)
            results = {
                "n_words": pa.array(np.bincount(words.row, minlength=batch.num_rows)),
                "spans": pa.array([_joined(row) for row in spans], batch.column("spans").type),
                "items": pa.array([sorted(row) for row in found], batch.column("items").type),
            }
            yield pa.RecordBatch.from_arrays(
                [results.get(name, column) for name, column in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return scan


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans in order; those that overlap or touch become one."""
    done = []
    for first, last in sorted(spans):
        if done and first <= done[-1]["last"]:
            done[-1]["last"] = max(last, done[-1]["last"])
        else:
            done.append({"first": first, "last": last})
    return done


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                         broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Add the columns n_words, spans and items: the words inside a window of a benchmark item.

    Words are runs of digits, letters a-z (A-Z count as these) and characters beyond ASCII. A window
    is `size` consecutive words of an item, or all words of a shorter one. `spans` are the hit runs of
    words (first and last + 1, counted from 0), `items` the sorted ids of items with a window in the text;
    items without id mark words but are not listed. Null and empty texts have no words. Each row of
    `docs` gives one row with its other columns; columns of the three names are replaced.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "decontamination")
    benchmark_windows(benchmark, size).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    blocks = max(1, -(-windows.count() // broadcast_windows))
    marked = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<first: long, last: long>>"),
        "items": F.array().cast("array<string>")})
    for block in range(blocks):
        items, hashes = defaultdict(dict), defaultdict(list)
        for row in windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toLocalIterator():
            items[row["size"]][bytes(row["words"])] = row["items"]
            hashes[row["size"]].append(row["hash"])
        sent = spark.sparkContext.broadcast({n: (np.array(hashes[n]), items[n]) for n in items})
        marked = marked.mapInArrow(_scanner(sent), marked.schema)
        if block < blocks - 1:
            marked.write.parquet(f"{folder}/block{block}")
            marked = spark.read.parquet(f"{folder}/block{block}")
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no window of a benchmark item occurs, with their own columns."""
    return keep_where(docs, ["text"], lambda rows: mark_benchmark_words(rows, benchmark, size), "size(spans) = 0")


def cut_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents with every hit run of words, and what separates its words, cut out of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    words = [m.span() for m in _WORD.finditer(texts[row])]
                    for span in reversed(spans):
                        begin, end = words[span["first"]][0], words[span["last"] - 1][1]
                        texts[row] = texts[row][:begin] + texts[row][end:]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    renamed, own = set_apart(docs, ["text"])
    marked = mark_benchmark_words(renamed, benchmark, size)
    return marked.mapInArrow(cut, marked.schema).select(*own)
