"""Sequence packing: tokens come back whole, places have no gaps, and few sequences are used."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotflow.llm.sequence_packing import best_fit, complete_bins, cut_documents, least_sequences, pack_pieces


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {room for room in rooms if room >= rest[0]}:
            others = list(rooms)
            others.remove(room)
            place(rest[1:], [*others, room - rest[0]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_few_pieces_need_as_few_sequences_as_any_packing(lengths):
    plan = complete_bins(Counter(lengths), 20)
    used = Counter()
    for filling, repeats in plan:
        assert sum(length * times for length, times in filling) <= 20
        used.update({length: times * repeats for length, times in filling})
    assert used == Counter(lengths)
    least = fewest(lengths, 20)
    assert least_sequences(Counter(lengths), 20) <= least == sum(repeats for _, repeats in plan)


def test_the_search_improves_on_best_fit():
    counts = Counter({7: 2, 6: 2, 5: 2, 4: 2, 3: 4, 2: 2})
    assert sum(x.repeats for x in complete_bins(counts, 14)) <= sum(x.repeats for x in best_fit(counts, 14))
    hard = Counter({6: 4, 4: 8, 5: 4, 3: 4})  # best fit pairs the sixes and leaves room that nothing fills
    assert sum(x.repeats for x in complete_bins(hard, 15)) == least_sequences(hard, 15)


def test_sequences_give_back_every_document(spark, tokenizer_path):
    texts = [None, "", "a", "Plain words. " * 40, "Ünï cödé 漢字 🙂 " * 9, "<|endoftext|> inside", "x" * 700, "\n\n  \t", "a"]
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, piece string")
    rows = pack_pieces(cut_documents(docs, tokenizer_path, capacity=64), capacity=64).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length <= 64
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.piece, row.start, ids))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(length for _, length in places[:i]) for i in range(len(places))]
        assert sum(length for _, length in places) <= 64
    assert len(sequences) == -(-sum(row.length for row in rows) // 64)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        found = sorted(documents[i], key=lambda x: x[0])
        assert np.concatenate([ids for _, _, ids in found]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(ids) == 64 for _, _, ids in found[1:])
        assert [start for _, start, _ in found] == [sum(len(x[2]) for x in found[:k]) for k in range(len(found))]


def test_other_columns_repeated_rows_and_bad_lengths(spark):
    rows = spark.createDataFrame([(3, "a", 9)] * 5 + [(10, None, 9)], "length long, file string, offset int")
    placed = pack_pieces(rows, capacity=10)
    assert placed.columns == ["length", "file", "sequence_id", "offset"]
    assert placed.count() == 6 and placed.select("sequence_id").distinct().count() == 3
    assert pack_pieces(rows.limit(0), capacity=10).count() == 0
    for length in (None, 0, 11):
        with pytest.raises(ValueError):
            pack_pieces(spark.createDataFrame([(length,)], "length long"), capacity=10)
