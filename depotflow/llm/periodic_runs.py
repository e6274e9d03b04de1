"""Find passages that repeat themselves back to back, such as a line pasted a hundred times.

A run is a longest stretch of words in which every word equals the one a fixed number of places (the period)
before it. Each run contains a Lyndon word of that length, and the longest Lyndon word that starts at a place
ends where the next smaller suffix starts. So there is one candidate for each place and each of the two orders of
the alphabet; how far its period reaches to both sides are two questions for the longest common extension.
Suffix trees of the words and of their reversal answer them in constant time.

Most text holds no run, and its words show it: all words of a run but the first period occurred at most one
period earlier. Trees are built only for stretches where that holds for long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.words import SPACED, Words, find_words, mix, pieces

#: Follows the last word in a suffix tree; smaller than all words.
END = -1


class SuffixTree:
    """The suffix tree of a sequence of numbers, made from left to right as Ukkonen describes it.

    Node 0 is the root. An edge is known by the node below it, with the place of its first number and the place
    after its last. Only inner nodes have children.
    """

    def __init__(self, numbers: list[int]):
        self.numbers = numbers = [*numbers, END]
        self.first, self.after, self.children = [0], [0], [{}]
        first, after, children, link, total = self.first, self.after, self.children, [0], len(numbers)
        node, edge, length, waiting = 0, 0, 0, 0
        for place, number in enumerate(numbers):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = place
                child = children[node].get(numbers[edge])
                if child is None:
                    children[node][numbers[edge]] = len(first)
                    parent = node
                else:
                    start = first[child]
                    size = after[child] - start
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if numbers[start + length] == number:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(first)  # a new node in the middle of the edge
                    children[node][numbers[edge]] = parent
                    first.append(start)
                    after.append(start + length)
                    children.append({numbers[start + length]: child, number: parent + 1})
                    link.append(0)
                    first[child] = start + length
                first.append(place)
                after.append(total)
                children.append(None)
                link.append(0)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1

    def tour(self, largest_first: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of the alphabet, and between neighbours the depth at which the tour turned."""
        first, after, children, total = self.first, self.after, self.children, len(self.numbers)
        suffixes, turns, turn = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            turn = min(turn, above)
            below = children[node]
            if below is None:
                suffixes.append(total - depth)
                turns.append(turn)
                turn = depth
                continue
            order = sorted(below, reverse=not largest_first)
            if largest_first and order[0] == END:
                order = [*order[1:], END]
            for number in order:  # the last one pushed is visited first
                child = below[number]
                stack.append((child, depth + after[child] - first[child], depth))
        return np.array(suffixes), np.array(turns[1:], np.int64)


class CommonExtension:
    """How many numbers two suffixes have in common at their start, for many pairs at once.

    It is the depth of the lowest node above both: the least depth at which the tour turned between them,
    looked up in two overlapping ranges whose lengths are powers of two.
    """

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray):
        self.rank = np.empty_like(suffixes)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [turns.astype(np.int32)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length for each pair of different suffixes."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix the next one that is smaller; the empty suffix is smaller than all."""
    found, waiting = np.zeros(len(rank), np.int64), []
    for place, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return found[:-1]


def runs_of(numbers: list[int], least_length: int = 6, least_exponent: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least that length and that many periods, by start and period."""
    total = len(numbers)
    tree = SuffixTree(numbers)
    suffixes, turns = tree.tour()
    forward = CommonExtension(suffixes, turns)
    other = np.empty_like(suffixes)
    other[tree.tour(largest_first=True)[0]] = np.arange(total + 1)
    del tree
    backward = CommonExtension(*SuffixTree(numbers[::-1]).tour())
    start = np.tile(np.arange(total), 2)
    after = np.concatenate([_next_smaller(rank.tolist()) for rank in (forward.rank, other)])
    period = after - start
    end = after + forward(start, after)
    begin = start - backward(total - start, total - after)
    long = end - begin >= np.maximum(least_length, least_exponent * period)
    found = np.unique(np.stack([begin, period, end - begin])[:, long], axis=1)
    return [(int(a), int(c), int(b)) for a, b, c in found.T]


def _repetitive(words: Words, least_length: int, least_exponent: int) -> np.ndarray:
    """Which words can be part of a run.

    A run of a period from k to 2k - 1 ends in at least k * (exponent - 1) words that each occurred less than 2k
    places earlier in the same text, and starts less than 2k places before them.
    """
    total = len(words.hash)
    marked = np.zeros(total + 1, np.int64)
    if not total:
        return marked[:0] > 0
    key = words.hash + mix(words.row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    gap = np.full(total, total)
    gap[order[again + 1]] = order[again + 1] - order[again]
    row_start = np.searchsorted(words.row, words.row)
    longest, k = np.bincount(words.row).max(), 1
    while least_exponent * k <= longest:
        near = np.concatenate([[False], gap < 2 * k, [False]])
        edges = np.flatnonzero(near[1:] != near[:-1])
        start, end = edges[::2], edges[1::2]
        long = end - start >= max(k * (least_exponent - 1), least_length - 2 * k + 1)
        start, end = start[long], end[long]
        np.add.at(marked, np.maximum(start - 2 * k + 1, row_start[start]), 1)
        np.add.at(marked, end, -1)
        k *= 2
    return np.cumsum(marked[:-1]) > 0


def find_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Add n_words, runs and collapsed to every document.

    Words are what stands between white space. `runs` lists each run of at least `least_length` words and
    `least_exponent` periods as (start, length, period) in words, by start and period; the period is the smallest and
    no neighbouring word extends the run. `collapsed` is the text with one period left of each run, its words joined
    by single spaces. Null and empty texts have no words. Each row gives one row with its other columns; columns of
    the three names are replaced.
    """
    names = ["n_words", "runs", "collapsed"]
    kept = docs.drop(*names)
    columns = [*kept.columns, *names]
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            words = find_words(texts, SPACED, lower=False)
            row_start = np.searchsorted(words.row, np.arange(len(texts) + 1))
            inside = np.concatenate([[False], _repetitive(words, least_length, least_exponent), [False]])
            edges = np.union1d(np.flatnonzero(inside[1:] != inside[:-1]), row_start)
            runs, keep = [[] for _ in range(len(texts))], {}
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if not inside[start + 1]:
                    continue
                row = int(words.row[start])
                shift = start - int(row_start[row])
                numbers = np.unique(words.hash[start:end], return_inverse=True)[1].tolist()
                for begin, length, period in runs_of(numbers, least_length, least_exponent):
                    runs[row].append((begin + shift, length, period))
                    rest = keep.setdefault(row, np.ones(row_start[row + 1] - row_start[row], bool))
                    rest[begin + shift + period : begin + shift + length] = False
            split = [text.split() for text in texts.cast(pa.binary()).to_pylist()]
            collapsed = [b" ".join(compress(x, keep[row]) if row in keep else x) for row, x in enumerate(split)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(row_start)),
                 pa.array([[dict(zip(("start", "length", "period"), x)) for x in found] for found in runs], pa.list_(run)),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], columns)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(find, ", ".join(
        [*fields, "n_words long", "runs array<struct<start: long, length: long, period: long>>", "collapsed string"]))


def summarise_runs(found: DataFrame) -> DataFrame:
    """Replace the columns of `find_runs` by n_runs, the run with most periods, and checksums of runs and collapsed text.

    Of runs with equally many periods the first is taken, then that of the smallest period. Without runs, start,
    length, period and exponent_milli (periods in thousandths, rounded down) are null.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    own = [name for name in found.columns if name not in ("n_words", "runs", "collapsed")]
    return found.withColumn("most", most).select(
        *own, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.call_function("div", F.col("most.length") * 1000, F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
