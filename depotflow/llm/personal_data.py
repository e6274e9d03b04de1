"""Find personal data in texts: addresses of mail and networks, phone, card and account numbers.

One pass of an Aho-Corasick automaton over a text finds the anchors: at-signs, plus signs, digits, the
`://` of addresses, and words that announce a number. Only around an anchor does a parser of its
kind look for the boundaries of a value and check it, by its length, its ranges or its check digits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.llm.words import pieces

#: Kinds of span in the order in which they are listed.
KINDS = ["email", "ip", "card", "phone", "login", "account"]
#: Words before the number of an account or a document.
CUES = ["account", "iban", "passport", "ssn", "konto", "compte", "cuenta"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+:[^\s/@:]+@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"[ .:#]{0,3}(?:(?i:no|nr|number)[ .:#]{1,3})?([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


@lru_cache(1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *[(cue, "account") for cue in CUES]]:
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The spans (first character, last + 1) of each kind in order; those of one kind don't overlap.

    Mail addresses, networks' addresses of four parts up to 255, card numbers of 13 to 19 digits that pass
    the Luhn check, international phone numbers of 9 to 15 digits, names with passwords inside links,
    and numbers of at least 6 characters that follow a cue word.
    """
    spans = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the rest of the text begins for a kind
    digits_end = 0
    lowered = text.encode().lower().decode()  # A-Z only, so that every character keeps its place
    for last, (anchor, length) in _anchors().iter(lowered):
        at = last - length + 1
        if anchor == "digit":
            if last < digits_end:
                continue
            digits_end = last + 1
            while digits_end < len(text) and text[digits_end] in "0123456789":
                digits_end += 1
            if last >= free["ip"] and (found := _IP.match(text, last)):
                free["ip"] = found.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
                    spans["ip"].append(found.span())
            if last >= free["card"] and (found := _CARD.match(text, last)):
                free["card"] = found.end()
                if 13 <= len(digits := _digits(found[0])) <= 19 and _luhn(digits):
                    spans["card"].append(found.span())
        elif at < free[anchor]:
            continue
        elif anchor == "email":
            first = at
            while first > free["email"] and text[first - 1] in _LOCAL:
                first -= 1
            if first < at and (found := _DOMAIN.match(text, at + 1)):
                free["email"] = found.end()
                spans["email"].append((first, found.end()))
        elif anchor == "phone":
            if found := _PHONE.match(text, at):
                free["phone"] = found.end()
                if 9 <= len(_digits(found[0])) <= 15:
                    spans["phone"].append(found.span())
        elif anchor == "login":
            if found := _LOGIN.match(text, last + 1):
                free["login"] = found.end()
                spans["login"].append(found.span())
        elif found := _ACCOUNT.match(text, last + 1):
            free["account"] = found.end()
            spans["account"].append(found.span(1))
    return spans


def list_spans(spans: dict[str, list[tuple[int, int]]], kinds: list[str]) -> str:
    """The spans as kind:first:end, by kind and then place, joined by commas."""
    return ",".join(f"{kind}:{first}:{end}" for kind in kinds for first, end in spans[kind])


def mask(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    kept, done = [], 0
    for first, end, kind in sorted((a, b, kind) for kind, own in spans.items() for a, b in own):
        if first >= done:
            kept += [text[done:first], f"[{kind}]"]
            done = end
    return "".join([*kept, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document: doc_id, a count for each kind, base_sha256, spans, masked.

    `spans` lists all spans as `list_spans` does, in characters; base_sha256 is the SHA-256 of the list of
    the first four kinds; `masked` is the text without them. Null and empty texts have no spans and an empty
    `masked`. Each row of `docs` gives one row, and its other columns are ignored.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = {name: [] for name in [*counts, "base_sha256", "spans", "masked"]}
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = find_spans(text)
                for kind in KINDS:
                    rows[f"n_{kind}"].append(len(spans[kind]))
                rows["base_sha256"].append(hashlib.sha256(list_spans(spans, KINDS[:4]).encode()).hexdigest())
                rows["spans"].append(list_spans(spans, KINDS))
                rows["masked"].append(mask(text, spans))
            types = [pa.int64()] * len(counts) + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, t) for x, t in zip(rows.values(), types)]], ["doc_id", *rows])

    kinds = ", ".join(f"{name} long" for name in counts)
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id long, {kinds}, base_sha256 string, spans string, masked string")
