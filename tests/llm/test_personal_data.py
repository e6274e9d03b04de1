"""Personal data against regular expressions over the whole text. All values are made up for the tests."""

import hashlib
import random
import re

from depotflow.llm.personal_data import find_personal_data, find_spans, mask

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits))


def expected(text):
    return {k: [m.span() for m in re.finditer(p, text) if passes(k, m[0])] for k, p in BASE.items()}


def test_random_texts():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@@", ".", "..", "+", "-", " ", "(", ")", "1", "25", "255", "256", "001", "4111 1111 1111 1111", "4111-1111",
             "x@y.z", "1.2.3.4", "é", "İ", "٣", "\n", "://", "account ", "+1 (017) 555-7713", "%", "_"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        found = find_spans(text)
        assert {kind: found[kind] for kind in BASE} == expected(text), text


def test_added_kinds_and_mask():
    text = "ftp://ann:pw1@host.example IBAN: DE44 5001 0517 5407 3249 31, or ann@host.example"
    assert mask(text, find_spans(text)) == "ftp://[login] IBAN: [account], or [email]"


def test_account_labels_in_either_case():
    for label in ["account number: ", "Account Number: ", "Account No. ", "ACCOUNT NR ", "İ IBAN ", "İ Passport No: "]:
        assert mask(f"{label}12345678.", find_spans(f"{label}12345678.")) == f"{label}[account]."
    assert mask("IBAN NO93 8601 1117 947", find_spans("IBAN NO93 8601 1117 947")) == "IBAN [account]"


def test_documents(spark):
    texts = ["x@y.zz 1.2.3.4", None, "", "7" * 300_000, "x@y.zz 1.2.3.4"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert rows[0]["spans"] == "email:0:6,ip:7:14" and rows[0]["n_email"] == rows[4]["n_ip"] == 1
    assert rows[1]["base_sha256"] == rows[2]["base_sha256"] == rows[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert find_personal_data(docs.limit(0)).collect() == []
