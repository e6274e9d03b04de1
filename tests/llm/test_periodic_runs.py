"""Runs of words against a search over all periods, and what is left of repetitive texts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from depotflow.llm.periodic_runs import find_runs, runs_of, summarise_runs


def all_runs(words, least_length=6, least_exponent=4):
    """Every run, found by comparing each word with the one a period later."""
    found = []
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smallest = all(part[q:] != part[:-q] for q in range(1, period))
            if end > start and len(part) >= max(least_length, least_exponent * period) and smallest:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9))
def test_runs_equal_a_search_over_all_periods(words, root, times):
    words = words[:20] + root * times + words[20:]
    assert runs_of(words) == all_runs(words)
    assert runs_of(words, 2, 2) == all_runs(words, 2, 2)


def test_documents_keep_one_period_of_each_run(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "go go go go go", "go\tgo  go go go go stop", "one two three four five six"]
    for _ in range(60):  # texts made up for the test: words of which some stretches repeat
        words = [f"w{rng.randrange(30)}" for _ in range(rng.randint(1, 80))]
        at, size = rng.randrange(len(words)), rng.randint(1, 12)
        texts.append(" ".join(words[:at] + words[at : at + size] * rng.randint(1, 7) + words[at + size :]))
    rows = list(enumerate(texts)) + [(3, texts[4])]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, text or "") for i, text in rows)
    repetitive = 0
    for row in found:
        words = (row.text or "").split()
        runs = all_runs(words)
        repetitive += bool(runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert repetitive > 20


def test_the_summary_names_the_run_with_most_periods(spark):
    texts = ["a a a a a a x b c b c b c b c b c b c b c y d d d d d d", "plain words", None]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {row.doc_id: row for row in summarise_runs(find_runs(docs)).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (3, 7, 14, 2, 7000)
    assert (rows[1].n_runs, rows[1].start, rows[2].exponent_milli) == (0, None, None)
    assert find_runs(docs.limit(0)).count() == 0
