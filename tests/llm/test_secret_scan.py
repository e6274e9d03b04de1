"""Secrets against regular expressions over the whole text. All credentials are made up for the tests."""

import hashlib
import random
import re

from depotflow.llm.secret_scan import find_candidates, mask_live_secrets, scan_secrets

SCHEMA = "doc_id long, text string, source string, spans string"
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def expected(text):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[1]) >= least]
    return ",".join(f"{kind}:{first}:{last}" for first, _, kind, last in sorted(found))


def test_spans_equal_those_of_the_patterns(spark):
    rng = random.Random(7)
    parts = ["token", "Secret", "api_key", "APIKEY", "=", ": ", ' = "', "'", '"', " ", "\n", "é", "😀", "abc", "abcdefgh", "AKIA", "AKIA0123456789AB",
             "0123456789abcdef" * 2, "deadbeef", "ſecret", "toKen", "=="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 20))) for _ in range(1500)]
    texts += [None, "", texts[0], "token=secret:abcdefghijk", "password=" + "x" * 200_000, "f" * 40]
    docs = spark.createDataFrame([(i // 2, t, f"s{i % 5}", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = scan_secrets(docs).collect()
    base = lambda spans: ",".join(s for s in spans.split(",") if not s.startswith("live"))
    assert sorted((r["doc_id"], base(r["spans"])) for r in rows) == sorted((i // 2, expected(t)) for i, t in enumerate(texts))
    for row in rows:
        assert row["base_sha256"] == hashlib.sha256(base(row["spans"]).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in [*PATTERNS, "live"]] == [len(re.findall(rf"\b{k}:", row["spans"])) for k in [*PATTERNS, "live"]]
    assert scan_secrets(docs.limit(0)).collect() == []


def test_copied_examples_are_not_live(spark):
    copied, own = "0123456789abcdef" * 2, "fedcba98765432100" * 2
    rows = [(i, f'token = "{copied}"', f"owner{i}", "") for i in range(5)] + [(i, f"My token: {own} .", None, "") for i in (7, 8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r["doc_id"]: r["n_live"] for r in scan_secrets(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 7: 1, 8: 1}
    masked = {r["doc_id"]: r["text"] for r in mask_live_secrets(docs).collect()}
    assert masked[0] == rows[0][1] and masked[7] == "My token: [secret] ."


def test_a_value_in_many_documents_of_two_owners_is_an_example(spark):
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    docs = spark.createDataFrame([(i, f"page {i}: token = {secret}", f"owner{i % 2}", "") for i in range(60)], SCHEMA)
    assert scan_secrets(docs).agg({"n_live": "sum"}).first()[0] == 0
    assert scan_secrets(docs.where("doc_id < 10")).agg({"n_live": "min"}).first()[0] == 1


def test_copies_that_are_gone_still_count(spark):
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    corpus = spark.createDataFrame([(i, f"token = {secret}", f"owner{i}", "") for i in range(20)], SCHEMA)
    left = corpus.where("doc_id = 0")
    assert mask_live_secrets(left).first()["text"] == "token = [secret]"
    assert mask_live_secrets(left, corpus=corpus).first()["text"] == f"token = {secret}"


def test_no_value_is_written_in_plain_text(spark):
    docs = spark.createDataFrame([(1, "token = abcd1234efgh5678", "a", "")], SCHEMA)
    assert "abcd1234efgh5678" not in str(find_candidates(docs).collect())
