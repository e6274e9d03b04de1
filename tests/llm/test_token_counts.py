"""Token counts against the tokenizers library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from depotflow.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_those_of_whole_texts(spark):
    rng = random.Random(3)
    parts = ["the", " of", "Haus", " Größe", "'s", "'ll", "\n", "\n\n", "  ", "\t", " ", "123", "½", "٣", "!!", "…", "<|endoftext|>", "<|endo", " ",
             " ", "\x1c", "\x85", "漢字", "😀", "՘", "꟝", "é", "x" * 70, "don't", "<|endoftext|><|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    texts += [None, "", " " * 5000, "ab " * 60_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    tokenizer = Tokenizer.from_file(PATH)
    found = {r["doc_id"]: r for r in count_tokens(docs, PATH).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        row = found[i]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), tokens, tokens > 1024), repr(text)
    assert count_tokens(docs.limit(0), PATH).collect() == []


def test_other_kinds_of_tokenizer_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH.replace("byte_bpe_50k", "word_bpe_49k"))
