"""Token counts of documents under a byte-level BPE tokenizer, without tokenizing whole texts.

Such a tokenizer first cuts a text into pre-tokens and then encodes each by itself, so a text's count
is the sum over its pre-tokens. Two tables look these up where the texts are: one of frequent pre-tokens,
taken from the vocabulary and broadcast, and one in each worker for those it has met. Only what
neither holds is encoded. Nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from depotflow.llm.words import pieces

#: How byte-level BPE tokenizers cut texts into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens that a worker remembers besides the frequent ones.
REMEMBERED = 400_000
#: Longer pre-tokens are encoded anew each time.
LONGEST_REMEMBERED = 64


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _lengths(tokenizer, texts: list[str]) -> dict[str, int]:
    return {text: len(x) for text, x in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False))}


def _other_characters(tokenizer) -> str:
    """A pattern of characters that the tokenizer may class otherwise than `regex` does.

    The two can follow different versions of Unicode. Characters beyond the basic plane count as such.
    """
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    pattern = regex.compile(PRE_TOKENS)
    other = []
    for code in [*range(128, 0xD800), *range(0xE000, 0x10000)]:
        text = f"a{chr(code)}1{chr(code)}!{chr(code)} "
        if [span for _, span in cut(text)] != [m.span() for m in pattern.finditer(text)]:
            other.append(f"\\u{code:04x}")
    return f"[{''.join(other)}\\U00010000-\\U0010ffff]"


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > `limit`) to every document.

    `tokenizer_path` names a byte-level BPE file of the `tokenizers` library, which only the Spark
    driver reads. The counts are those of its `encode` without added special tokens; special strings inside
    a text are one token each. Null and empty texts have 0 bytes and tokens. Each row gives one row
    with its other columns; columns of the three names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    settings = json.loads(definition)
    cutter = settings["pre_tokenizer"] or {}
    if cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"] or settings["normalizer"]:
        raise ValueError("the tokenizer does not cut texts as byte-level BPE does")
    tokenizer = _tokenizer(definition)
    vocabulary = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    frequent = _lengths(tokenizer, [x for x in vocabulary if "�" not in x and regex.fullmatch(PRE_TOKENS, x)])
    specials = "|".join(regex.escape(x["content"]) for x in settings["added_tokens"])
    sent = docs.sparkSession.sparkContext.broadcast((definition, frequent, specials, _other_characters(tokenizer)))
    names = ["n_bytes", "n_tokens", "over_limit"]
    kept = docs.drop(*names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent, specials, other = sent.value
        tokenizer = _tokenizer(definition)
        special = regex.compile(specials or r"(?!)")
        cut, other, lengths = regex.compile(PRE_TOKENS).findall, regex.compile(other), dict(frequent)
        for batch in pieces(batches, "text", 1_000_000):
            texts = pc.fill_null(batch.column("text"), "")
            totals, parts = [], []
            for text in texts.to_pylist():
                whole = not text.isascii() and other.search(text)
                found = [] if whole else special.findall(text)
                totals.append(len(tokenizer.encode(text, add_special_tokens=False)) if whole else len(found))
                parts.append([] if whole else [x for part in special.split(text) for x in cut(part)] if found else cut(text))
            if len(lengths) > len(frequent) + REMEMBERED:
                lengths = dict(frequent)
            new = set().union(*parts) - lengths.keys()
            lengths.update(_lengths(tokenizer, list(new)))
            n_tokens = [total + sum(map(lengths.__getitem__, part)) for total, part in zip(totals, parts)]
            for text in new:
                if len(text) > LONGEST_REMEMBERED:
                    del lengths[text]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens], pa.bool_())], [*batch.schema.names, *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(count, ", ".join([*fields, "n_bytes long", "n_tokens long", "over_limit boolean"]))
