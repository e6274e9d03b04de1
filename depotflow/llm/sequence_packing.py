"""Pack tokenized documents into training sequences of a fixed length, with as little padding as possible.

Only how many pieces there are of each length decides how well they pack, and there are no more lengths
than places in a sequence. So the search for good fillings works on that small table of counts, whatever
the size of the corpus, and each piece then finds its place by its number among those of its length.

The search is bin completion: it takes the longest piece left, lists the fillings of the room beside it
that no other filling dominates, and goes on with the one that wastes least. Where that needs more
sequences than the lower bound, it returns to earlier choices, and leaves a branch once its waste rules
out a better result than the best one so far, which at first is that of best fit.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.token_counts import PRE_TOKENS
from depotflow.llm.words import pieces as text_pieces
from depotflow.settings import fresh_dir


#: Latest choices to which the search can return; each keeps the sums that its lengths can reach.
RETURNS = 100
#: Lengths of pieces and how often each occurs.
Pieces = tuple[tuple[int, int], ...]


class Filling(NamedTuple):
    """Pieces that fill one sequence, longest first, and how many sequences are filled so."""

    pieces: Pieces
    repeats: int


# --- tokens ----------------------------------------------------------------------------------

def _byte_level_ranks(settings: dict) -> dict[bytes, int]:
    """The bytes of every token, read from the printable characters by which such files write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {token["content"] for token in settings["added_tokens"]}
    vocabulary = settings["model"]["vocab"]
    merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in settings["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer does not merge in the order of its ids")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class _Encoder:
    """Token ids as the `tokenizers` library gives them, by a faster library wherever both agree.

    The two may class a character differently. Texts with such characters, and with characters beyond the
    basic plane, are left to the first.
    """

    def __init__(self, definition: str, differing: str | None = None):
        import tiktoken
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        self.exact = Tokenizer.from_str(definition)
        self.fast = tiktoken.Encoding("corpus", pat_str=PRE_TOKENS, mergeable_ranks=_byte_level_ranks(settings),
                                      special_tokens={token["content"]: token["id"] for token in settings["added_tokens"]})
        self.differing = self._differing() if differing is None else differing
        self.search = regex.compile(self.differing).search

    def _differing(self) -> str:
        codes = [*range(128, 0xD800), *range(0xE000, 0x10000)]
        texts = [f"a{chr(code)}1{chr(code)}!{chr(code)} " for code in codes]
        exact = self.exact.encode_batch_fast(texts, add_special_tokens=False)
        other = [code for code, text, x in zip(codes, texts, exact) if x.ids != self.fast.encode_ordinary(text)]
        return f"[{''.join(f'\\u{code:04x}' for code in other)}\\U00010000-\\U0010ffff]"

    def __call__(self, text: str) -> np.ndarray:
        if not text.isascii() and self.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The tokens of every document in pieces of at most `capacity`: doc_id, piece, start, length, ids.

    `docs` has doc_id and text. `tokenizer_path` names a byte-level BPE file of the `tokenizers` library, which
    only the Spark driver reads. `end_id` follows each document. Only documents longer than `capacity` are cut;
    then all pieces but the first are full. `start` counts the document's tokens before the piece, and `ids` are
    little-endian unsigned 32-bit numbers. A null or empty text is one piece that holds `end_id` alone.
    Each row gives its own pieces, rows with a repeated or null doc_id too; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((definition, _Encoder(definition).differing))
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(*sent.value)
        for batch in text_pieces(batches, "text"):
            rows, numbers, starts, ids = [], [], [], []
            for row, text in enumerate(pc.fill_null(batch.column("text"), "").to_pylist()):
                tokens = np.append(encode(text), end_id).astype("<u4")
                edges = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for number, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


# --- the search for fillings -----------------------------------------------------------------

def least_sequences(counts: Counter[int], capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    Pieces over half the capacity need one each. For each length k, those over half leave room only for what is
    at most as long as that room, so pieces from k to half the capacity must fit into it or need more.
    """
    n = np.zeros(capacity + 1, np.int64)
    n[list(counts)] = list(counts.values())
    number, total = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(1, half + 1)
    with_room = number[capacity - k] - number[half]
    room = with_room * capacity - (total[capacity - k] - total[half])
    beyond = np.maximum(0, -((room - (total[half] - total[k - 1])) // capacity))
    return int(number[-1] - number[half] + beyond.max(initial=0))


def _dominated(filling: Pieces, room: int, left: Counter[int]) -> bool:
    """Whether one piece that is left could stand for a shorter one of the filling, or for two of them."""
    spare, uses = room - sum(length * times for length, times in filling), dict(filling)
    pairs = [a + b for a, b in combinations(uses, 2)] + [2 * length for length, times in filling if times > 1]
    ranges = [(length + 1, length + spare) for length in uses] + [(total, total + spare) for total in pairs]
    return any(left[length] > uses.get(length, 0) for first, last in ranges for length in range(first, last + 1))


def fillings(left: Counter[int], room: int) -> Iterator[Pieces | None]:
    """Ways to fill `room` with pieces that are left, those that waste least first; None for each dominated one."""
    lengths = sorted(length for length, count in left.items() if count and length <= room)
    sums = [1]  # bit t of sums[i]: the i shortest lengths can add up to t
    for length in lengths:
        reach, count, step = sums[-1], min(left[length], room // length), 1
        while count:
            step = min(step, count)
            reach |= reach << (step * length)
            count, step = count - step, step * 2
        sums.append(reach & ((2 << room) - 1))

    def exact(i: int, total: int) -> Iterator[Pieces]:
        if not total:
            yield ()
            return
        while i and sums[i] >> total & 1:
            i -= 1
            for times in range(min(left[lengths[i]], total // lengths[i]), 0, -1):
                rest = total - times * lengths[i]
                if sums[i] >> rest & 1:
                    yield from (((lengths[i], times), *others) for others in exact(i, rest))

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            yield from (None if _dominated(filling, room, left) else filling for filling in exact(len(lengths), total))


def _fill(left: Counter[int], filling: Pieces) -> Filling:
    """Use a filling as often as the pieces left allow."""
    repeats = min(left[length] // times for length, times in filling)
    for length, times in filling:
        left[length] -= times * repeats
    return Filling(filling, repeats)


def best_fit(counts: Counter[int], capacity: int) -> list[Filling]:
    """Fill sequences one after the other with the longest piece that still fits."""
    left, plan = Counter(counts), []
    lengths = sorted(left, reverse=True)
    while lengths:
        filling, room = [], capacity
        for length in lengths:
            if times := min(left[length], room // length):
                filling.append((length, times))
                room -= times * length
        plan.append(_fill(left, tuple(filling)))
        lengths = [length for length in lengths if left[length]]
    return plan


def complete_bins(counts: Counter[int], capacity: int, tries: int = 5_000) -> list[Filling]:
    """Fillings that together use up all pieces, in as few sequences as found among `tries` fillings.

    Sequences that can be filled alike are decided on together. The search ends early at the lower bound, and
    of a long series of choices it can change the latest ones.
    """
    counts = +counts
    best = best_fit(counts, capacity)
    fewest, bound = sum(x.repeats for x in best), least_sequences(counts, capacity)

    def choices(left: Counter[int]) -> Iterator[Pieces | None]:
        longest = max(left)
        for filling in fillings(left - Counter([longest]), capacity - longest):
            uses = Counter({longest: 1}) + Counter(dict(filling or ()))
            yield None if filling is None else tuple(uses.items())

    chosen: list[Filling] = []
    stack = deque([(counts, choices(counts), 0, 0)] if fewest > bound else [], maxlen=RETURNS)
    while stack and fewest > bound and tries:
        left, options, depth, used = stack[-1]
        filling = next(options, ())
        tries -= 1
        if not filling:
            if filling == ():
                stack.pop()
            continue
        left = Counter(left)
        chosen[depth:] = [_fill(left, filling)]
        left, used = +left, used + chosen[-1].repeats
        if not left and used < fewest:
            fewest, best = used, list(chosen)
        elif left and used + least_sequences(left, capacity) < fewest:
            stack.append((left, choices(left), depth + 1, used))
    return best


# --- places ----------------------------------------------------------------------------------

def pack_pieces(pieces: DataFrame, capacity: int = 2048, tries: int = 5_000) -> DataFrame:
    """Add sequence_id (from 0) and offset to pieces, so that sequences hold at most `capacity` without gaps.

    Reads only `length`, from 1 to `capacity`; another length, or none, is an error. The pieces are written
    once below the checkpoint folder, so that counts and places come from the same rows. Those of one length
    are numbered file by file. Rows keep their other columns; columns of the two names are replaced.
    """
    spark = pieces.sparkSession
    stored = fresh_dir(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(stored)
    pieces = spark.read.parquet(stored)
    counts = Counter({row.length: row["count"] for row in pieces.groupBy("length").count().limit(capacity + 2).collect()})
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")

    places, first, sequence = [], Counter(), 0
    for filling, repeats in complete_bins(counts, capacity, tries):
        offset = 0
        for length, times in filling:
            places.append((length, first[length], times, sequence, offset))
            first[length] += times * repeats
            offset += times * length
        sequence += repeats
    sent = spark.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 5).T)

    own = [f"own_{i}" for i in range(len(pieces.columns))]
    rows = pieces.select(*[F.col(f"`{name}`").alias(new) for name, new in zip(pieces.columns, own)],
                         F.col("length").alias("length"), F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    sizes = rows.groupBy("length", "file").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("length").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "file").orderBy("row"))
    numbered = rows.withColumn("within", within).join(before, ["length", "file"]).select(
        *own, "length", (F.col("before") + F.col("within") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, times, sequence, offset = sent.value
        starts = (length << 48) + first
        for batch in batches:
            mine, number = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "number"))
            at = np.searchsorted(starts, (mine << 48) + number, side="right") - 1
            turn, nth = np.divmod(number - first[at], times[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence[at] + turn), pa.array(offset[at] + nth * mine)],
                [*own, "sequence_id", "offset"])

    fields = [f"{new} {field.dataType.simpleString()}" for new, field in zip(own, pieces.schema)]
    placed = numbered.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))
    return placed.select(*[F.col(new).alias(name) for name, new in zip(pieces.columns, own)], "sequence_id", "offset")

