"""Quality rules for documents: repetition, length, and how far a text's make-up is from its language's.

Two histograms describe a text: how its characters spread over a few classes, and how often the
commonest words of its language occur. The corpus itself says which languages and which words these are. The same
histograms over all documents of a language are the reference, and the Jensen-Shannon distance to the nearest
reference tells running text from tables, symbol noise, capitals and word lists. Short texts have noisy histograms,
so the distances count from a minimum number of words on, and shorter texts may lie farther off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.columns import keep_where
from depotflow.llm.words import SPACES, Words, find_words, ngrams, pieces, text_bytes

#: How many of the commonest words of each language are told apart.
COMMON_WORDS = 25
#: The smallest share of all documents that makes a language; so there are at most 100 references.
LEAST_SHARE = 0.01
#: Classes of bytes; all bytes of characters beyond ASCII are one class.
CHARACTER_CLASSES = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\v\f", ".,;:'\"-()", "!?", "#*$%&|<>",
]
SYMBOLS = b"#*$%&|<>"

#: Fewest words for which the distances count.
MIN_WORDS = 50
#: Greatest distances of a long text, and how much more a text of n words may have (that over n).
MAX_CHARACTER_DISTANCE, CHARACTER_ALLOWANCE = 0.15, 8
MAX_WORD_DISTANCE, WORD_ALLOWANCE = 0.22, 16

_CLASS_OF = np.full(256, len(CHARACTER_CLASSES) + 1)
_CLASS_OF[128:] = len(CHARACTER_CLASSES)
for _number, _characters in enumerate(CHARACTER_CLASSES):
    _CLASS_OF[list(_characters.encode())] = _number
_CLASSES = len(CHARACTER_CLASSES) + 2


def common_words(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Hashes, in order, of the words that most documents of each language have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = find_words(batch.column("text"))
            own = pc.index_in(batch.column("lang"), pa.array(languages, batch.column("lang").type)).fill_null(-1).to_numpy(zero_copy_only=False)
            order = np.lexsort((words.hash, words.row))
            row, word = words.row[order], words.hash[order]
            new = (np.diff(row, prepend=-1) != 0) | (np.diff(word, prepend=np.uint64(0)) != 0)
            lang, word = own[row[new]], word[new]
            order = np.lexsort((word, lang))[np.count_nonzero(lang < 0) :]
            lang, word = lang[order], word[order]
            first = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(word, prepend=np.uint64(0)) != 0))
            yield pa.RecordBatch.from_pydict({
                "lang": lang[first].astype(np.int32), "word": word[first].view(np.int64), "texts": np.diff(np.append(first, len(word)))})

    counts = docs.select("lang", "text").mapInArrow(count, "lang int, word long, texts long")
    counts = counts.groupBy("lang", "word").agg(F.sum("texts").alias("texts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("texts"), "word"))
    found = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).select("word").distinct().toPandas()
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _histograms(texts: pa.Array, words: Words, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes and of the listed words (the last one: all others) in each text."""
    count = len(texts)
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(count), np.diff(offsets))
    characters = np.bincount(rows * _CLASSES + _CLASS_OF[data], minlength=count * _CLASSES).reshape(count, -1)
    place = np.searchsorted(listed, words.hash)
    place = np.where(np.append(listed, np.uint64(0))[place] == words.hash, place, len(listed))
    common = np.bincount(words.row * (len(listed) + 1) + place, minlength=count * (len(listed) + 1)).reshape(count, -1)
    return tuple(x / np.maximum(x.sum(1, keepdims=True), 1) for x in (characters, common))


def language_references(docs: DataFrame, languages: list[str], listed: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean histograms of all documents of each language: characters, and the `listed` words.

    Texts of fewer than `MIN_WORDS` words are left out. Each other text has the same weight,
    and the means are of square roots, so that a minority of odd texts hardly moves them.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in pieces(batches, "text"):
            words = find_words(batch.column("text"))
            enough = np.bincount(words.row, minlength=batch.num_rows) >= MIN_WORDS
            both = np.sqrt(np.hstack([np.ones((batch.num_rows, 1)), *_histograms(batch.column("text"), words, listed)]))
            own = np.array(batch.column("lang").to_pylist(), object)
            for language in languages:
                sums[language] = sums.get(language, 0) + both[enough & (own == language)].sum(0)
        for language, values in sums.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [language] * len(values), "place": np.arange(len(values), dtype=np.int32), "value": values})

    sums = docs.select("lang", "text").mapInArrow(add_up, "lang string, place int, value double")
    found: dict[str, dict[int, float]] = {}
    for row in sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row["lang"], {})[row["place"]] = row["value"]
    squares = {lang: np.array([x[i] for i in range(len(x))]) ** 2 for lang, x in found.items() if x[0] > 0}
    return {lang: tuple(part / part.sum() for part in np.split(x[1:], [_CLASSES])) for lang, x in squares.items()}


def jensen_shannon(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of `shares` to `reference`."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(1)
        apart += np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(1)
    return np.sqrt(np.maximum(apart, 0) / 2)


def _repetition(texts: pa.Array, words) -> tuple[np.ndarray, np.ndarray]:
    """In each text: lines with a word that equal an earlier line; words in 3-word windows that recur."""
    count = len(texts)
    lines = find_words(texts, np.arange(256) != 10, lower=False)
    starts = np.searchsorted(lines.start, words.start, side="right") - 1
    filled = np.zeros(len(lines.hash), bool)
    filled[starts] = True
    _, first = np.unique(np.stack([lines.row.astype(np.uint64), lines.hash]), axis=1, return_index=True)
    filled[first] = False
    at, hashes = ngrams(words, 3)
    order = np.lexsort((hashes, words.row[at]))
    same = (np.diff(hashes[order]) == 0) & (np.diff(words.row[at][order]) == 0)
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = same
    recurring = at[order[again[1:] | again[:-1]]]
    change = np.bincount(recurring, minlength=len(words.hash) + 3) - np.bincount(recurring + 3, minlength=len(words.hash) + 3)
    repeated = np.cumsum(change)[: len(words.hash)] > 0
    return (np.bincount(lines.row[filled], minlength=count), np.bincount(words.row[repeated], minlength=count))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add the measures and the verdict of the quality rules to every document.

    Words are split at white space, and case counts. New columns, which replace others of their names:
    n_words; word_chars, characters in words; n_symbols, characters of `#*$%&|<>`; n_dup_lines, lines with
    a word that equal an earlier line; n_repeat_words, words in 3-word windows that occur twice or more;
    character_distance and word_distance to the nearest language (null without words or a reference);
    base_failed, for fewer than 50 words or more than half of them repeated; kept. Null and empty texts
    have no words and fail. A text whose `lang` is too rare for a reference is judged without distances, and one
    without `lang` by the nearest language. Each row gives one row.
    """
    found = docs.where("lang is not null").groupBy("lang").count()
    least = docs.count() * LEAST_SHARE
    languages = sorted(row["lang"] for row in found.where(F.col("count") >= least).collect())
    listed = common_words(docs, languages)
    references = language_references(docs, languages, listed)
    columns = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
               "character_distance": "double", "word_distance": "double", "base_failed": "boolean", "kept": "boolean"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, count = batch.column("text"), batch.num_rows
            words = find_words(texts, lower=False)
            data, offsets = text_bytes(texts)
            rows = np.repeat(np.arange(count), np.diff(offsets))
            n_words = np.bincount(words.row, minlength=count)
            leads = ~SPACES[data] & ((data & 0xC0) != 0x80)
            symbols = np.isin(data, list(SYMBOLS))
            duplicates, repeats = _repetition(texts, words)
            distances = np.full((2, count), np.nan)
            if references:
                shares = _histograms(texts, find_words(texts), listed)
                each = np.array([[jensen_shannon(s, r) for s, r in zip(shares, both)] for both in references.values()])
                distances = each[each.sum(1).argmin(0), :, np.arange(count)].T
                other = [lang is not None and lang not in references for lang in batch.column("lang").to_pylist()]
                distances[:, (n_words == 0) | np.array(other)] = np.nan
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            per_word = 1 / np.maximum(n_words, 1)
            far = distances[0] > MAX_CHARACTER_DISTANCE + CHARACTER_ALLOWANCE * per_word
            far |= distances[1] > MAX_WORD_DISTANCE + WORD_ALLOWANCE * per_word
            far &= n_words >= MIN_WORDS
            found = [n_words, np.bincount(rows[leads], minlength=count), np.bincount(rows[symbols], minlength=count), duplicates,
                     repeats, *distances, failed, ~failed & ~far]
            held = [(name, column) for name, column in zip(batch.schema.names, batch.columns) if name not in columns]
            yield pa.RecordBatch.from_arrays([*[c for _, c in held], *[pa.array(x, from_pandas=True) for x in found]],
                                             [*[name for name, _ in held], *columns])

    kept = docs.drop(*columns)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(judge, ", ".join(fields + [f"{name} {kind}" for name, kind in columns.items()]))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    return keep_where(docs, ["text", "lang"], judge_quality, "kept")
