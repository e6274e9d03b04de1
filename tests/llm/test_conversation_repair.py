"""Conversation repair against a shortest-path search over all edits, and its defined results for odd rows."""

import hashlib
import heapq
import random
import re
from tempfile import SpooledTemporaryFile

from depotflow.llm import conversation_repair
from depotflow.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, edits, faults and remaining turns, by trying the edits in order of cost and then of the alphabet."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, left = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, faults, left
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        steps = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, left))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                steps += [(extra, "K", i + 1, role, text)] if role in ("system", "user", "assistant") else []
                steps += [(2 + extra, "R", i + 1, new, text) for new in ("user", "assistant")]
        for price, letter, then, role, text in steps:
            if re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + letter, then, roles + role[0], (*left, f"{role}:{text}")))


def test_repairs_equal_a_search_over_all_edits(spark):
    # chat turns made up for the test
    rng = random.Random(3)
    texts = ["Yes.", "No", "Why?", " ", "", None, "Right!\n", "Well then"]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice(texts)) for conv in range(60) for _ in range(rng.randint(1, 9))]
    found = {row.conv_id: row for row in report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(found) == 60
    for conv, row in found.items():
        turns = sorted((r[1:] for r in rows if r[0] == conv),
                       key=lambda r: [(x is not None, x if x is not None else 0) for x in r])
        cost, audit, faults, left = cheapest(turns)
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()
        numbers = {turn for turn, _, _ in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_alternate_and_keep_their_texts(spark):
    # chat turns made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Are you there?"), (1, 2, "user", "Are you there?")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.edit, r.fault, r.old_role, r.role, r.text) for r in found] == [
        ("keep", None, "system", "system", "Be kind."), ("keep", None, "user", "user", "Hello."),
        ("rerole", None, "user", "assistant", "Are you there?"), ("delete", "duplicate", "user", "user", "Are you there?")]


def test_long_conversations_cross_batches(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5001)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        row = report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert row.audit == "K" * 5001 + "I" and row.cost == 2 and row.gaps == 0


def test_edits_come_back_in_order_from_a_file():
    with SpooledTemporaryFile(10) as file:
        file.write(bytes(range(200)))
        assert list(conversation_repair._backwards(file, block=7)) == list(range(199, -1, -1))


def test_no_rows_and_other_columns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert report_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "x", 5)], SCHEMA + ", fault string, place long")
    assert [(r.edit, r.role, r.text) for r in repair_conversations(rows).collect()] == [("keep", "user", "Hi."), ("insert", "assistant", "")]
