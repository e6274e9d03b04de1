"""Score documents with a stupid-backoff language model of the whole corpus.

The model is a table of counts of word pairs and of words. Every task holds the counts of the frequent ones,
of which there are few by definition, so most of a document's score is known where its text is read. Only
rare pairs meet to be counted, and then rare words are joined to the table; as they are rare, no key gathers
many documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.words import Words, find_words, pieces
from depotflow.settings import fresh_dir

#: What the score of a word is multiplied with when no other document has its pair.
BACKOFF = 0.4
#: Bytes of text for each partition of the counts.
PARTITION_BYTES = 16_000_000
#: A word is frequent if it makes up at least one in so many of all words. No more words than this can be frequent.
FREQUENT_WORDS = 1_000_000
#: The same for pairs, which are chosen by a sample of about so many bytes of text and then counted in all of it.
FREQUENT_PAIRS = 2_000_000
SAMPLE_BYTES = 32_000_000
#: Rows that are added up at once.
_BLOCK_ROWS = 1_000_000
#: Words are told apart by this many bits of their hash.
_WORD_BITS = np.uint64(32)
_LOW = np.uint64(2**32 - 1)
#: What a document asks for: `value` times the logarithm of a word's count, or the count of a pair that it has
#: `value` times. A gram is a pair of words' codes; a word alone has 0 before it. Where the second code is 0,
#: `value` is a part of the score that is done.
_ASKED = "key long, gram long, value double"


def _codes(words: Words) -> np.ndarray:
    """Each word as a number above 0."""
    return np.maximum(words.hash >> _WORD_BITS, np.uint64(1))


def _pairs(words: Words) -> np.ndarray:
    """Each word with the one before it as a gram. The first word of a text stands alone."""
    second = _codes(words)
    first = np.concatenate([[np.uint64(0)], second[:-1]])[: len(second)]
    return np.where(np.diff(words.row, prepend=-1) != 0, np.uint64(0), first << _WORD_BITS) | second


def _find(table: tuple[np.ndarray, np.ndarray], gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the grams that a table has, 1 for others, and which it has."""
    grams, counts = table
    place = np.searchsorted(grams, gram)
    found = grams[place] == gram
    return np.where(found, counts[place], 1), found


def _table(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Grams in order and their counts. A last gram beyond all others ends them."""
    gram, count = found["gram"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(gram)
    return np.append(gram[order], np.uint64(2**64 - 1)), np.append(count[order], 1)


def _count(docs: DataFrame, grams: Callable[[Words], np.ndarray]) -> DataFrame:
    """How often all texts have each of the `grams` of their words: gram, count."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        gram, place = np.unique(np.concatenate([gram for gram, _ in found]), return_inverse=True)
        number = np.bincount(place, np.concatenate([number for _, number in found]), len(gram))
        return pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "count": number.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in pieces(batches, "text"):
            found.append(np.unique(grams(find_words(batch.column("text"))), return_counts=True))
            size += len(found[-1][0])
            if size >= _BLOCK_ROWS:
                yield merged(found)
                found, size = [], 0
        if found:
            yield merged(found)

    return docs.select("text").mapInArrow(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def _asked(key: np.ndarray, gram: np.ndarray, value: np.ndarray, score: np.ndarray, score_key: np.ndarray) -> pa.RecordBatch:
    done = score_key.view(np.uint64) & ~_LOW
    return pa.RecordBatch.from_pydict({
        "key": np.concatenate([key, score_key]), "gram": np.concatenate([gram, done]).view(np.int64),
        "value": np.concatenate([value, score]).astype(np.float64)})


def score_documents(docs: DataFrame) -> DataFrame:
    """The mean score of each document's words: doc_id, n_words, score (a natural logarithm).

    A word's score is the count of its pair with the word before it in other documents over the count of
    that word, or `BACKOFF` times the word's share of all words if no other document has the pair. The
    first word of a text has the latter. Words are split at white space, and A-Z count as a-z; words are told
    apart by 32 bits of a hash, so a few rare ones share their counts. Texts without words, null ones
    included, have no score. Each row of `docs` gives one row, and its other columns are ignored.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    size, all_words = docs.agg(F.sum(F.octet_length("text")), F.sum(n_words)).first()
    size, all_words = size or 0, all_words or 0
    parts = int(size // PARTITION_BYTES) + 1
    spark = docs.sparkSession

    share = min(1.0, SAMPLE_BYTES / max(size, 1))
    sampled = _count(docs.sample(share, seed=1), _pairs).where(F.col("count") * FREQUENT_PAIRS >= all_words * share)
    chosen = spark.sparkContext.broadcast(_table(sampled.toArrow()))

    def words_and_chosen(words: Words) -> np.ndarray:
        pairs = _pairs(words)
        return np.concatenate([_codes(words), pairs[_find(chosen.value, pairs)[1] & (pairs > _LOW)]])

    # Written first, as both the frequent and the rare ones are read from it.
    folder = f"{fresh_dir(spark, 'language_model')}/counts"
    _count(docs, words_and_chosen).write.parquet(folder)
    counted = spark.read.parquet(folder)
    is_word = F.shiftrightunsigned("gram", 32) == 0
    is_frequent = F.col("count") * FREQUENT_WORDS >= all_words
    frequent = spark.sparkContext.broadcast(_table(counted.where(~is_word | is_frequent).toArrow()))
    rare_words = counted.where(is_word & ~is_frequent)

    def score_pairs(gram: np.ndarray, own: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What pairs add to a score, and where a rare word's count is still to be asked for, which and how often."""
        others = total - own
        known = (others > 0) & (gram > _LOW)
        word, times = np.where(known, gram >> _WORD_BITS, gram & _LOW), np.where(known, -own, own)
        count, found = _find(frequent.value, word)
        return own * np.log(np.where(known, others, BACKOFF / all_words)) + times * np.log(count), ~found, word, times

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4_000_000):
            words, keys = find_words(batch.column("text")), batch.column("key").to_numpy()
            pair = _pairs(words)
            order = np.lexsort((pair, words.row))
            new = np.flatnonzero((np.diff(pair[order], prepend=np.uint64(0)) != 0) | (np.diff(words.row[order], prepend=-1) != 0))
            own, row, pair = np.diff(np.append(new, len(order))), words.row[order[new]], pair[order[new]]
            total, found = _find(frequent.value, pair)
            here = found | (pair <= _LOW)
            score, rare, word, times = score_pairs(pair[here], own[here], total[here])
            yield _asked(
                keys[np.concatenate([row[~here], row[here][rare]])], np.concatenate([pair[~here], word[rare]]),
                np.concatenate([own[~here], times[rare]]), np.bincount(row[here], score, len(keys)), keys)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up what is known of each document's score, and ask for rare words."""

        def settled(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            key, gram, value, total = (x.to_numpy() for x in pa.Table.from_batches(block).columns)
            gram = gram.view(np.uint64)
            done, alone = gram & _LOW == 0, (gram <= _LOW) & (gram > 0)
            pair = ~done & ~alone
            score, rare, word, times = score_pairs(gram[pair], value[pair], total[pair])
            sums.append(added(np.concatenate([key[pair], key[done]]), np.concatenate([score, value[done]])))
            return _asked(
                np.concatenate([key[pair][rare], key[alone]]), np.concatenate([word[rare], gram[alone]]),
                np.concatenate([times[rare], value[alone]]), np.zeros(0), np.zeros(0, np.int64))

        def added(key: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(key, return_inverse=True)
            return keys, np.bincount(place, score, len(keys))

        sums, block, rows = [], [], 0
        for batch in batches:
            block.append(batch)
            rows += len(batch)
            if rows >= _BLOCK_ROWS:
                yield settled(block)
                block, rows = [], 0
        if block:
            yield settled(block)
        if sums:
            keys, scores = added(*map(np.concatenate, zip(*sums)))
            yield _asked(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0), scores, keys)

    # Partial counts would save little, as most rare pairs are in one text only.
    total = F.sum("value").over(Window.partitionBy("gram")).alias("total")
    asked = keyed.select("key", "text").mapInArrow(ask, _ASKED).repartition(parts, "gram").select("key", "gram", "value", total)
    words = asked.mapInArrow(settle, _ASKED).join(rare_words, "gram", "left")
    is_done = F.col("gram").bitwiseAND(2**32 - 1) == 0
    part = F.when(is_done, F.col("value")).otherwise(F.col("value") * F.log(F.coalesce("count", F.lit(1))))
    answers = words.groupBy("key").agg(F.sum(part).alias("score"))
    rows = keyed.select("doc_id", "key", n_words.alias("n_words"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    scored = answers.join(copies, "key").select("key", (F.col("score") / F.col("copies")).alias("score"))
    return rows.join(scored, "key", "left").select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")).alias("score"))
