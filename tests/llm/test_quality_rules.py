"""Measures of the quality rules against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa

from depotflow.llm.quality_rules import COMMON_WORDS, common_words, judge_quality, keep_good
from depotflow.llm.words import find_words

#: Some frequent words of five languages; Finnish shares hardly any with the others.
FREQUENT = {
    "de": "der die und in den von zu das mit sich des auf für ist im",
    "en": "the of and to in a is that for it with as was on be",
    "es": "de la que el en y a los se del las un por con no",
    "fi": "ja on ei se että oli hän mutta niin kun joka ovat myös kuin sen",
    "fr": "de la le et les des en un du une que est pour qui dans",
}
SCHEMA = "doc_id long, text string, lang string, kept string"


def measured(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    threes = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, three in enumerate(zip(words, words[1:], words[2:])) if threes[three] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^ \t-\r]", line):
            duplicates += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated), failed


def test_measures(spark):
    rng = random.Random(9)
    parts = ["a", "B", "é", "#", "|", "漢😀", " ", " ", "\n", "\n", "\t", "\r", " ", "same line\n", "x y z "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 400))) for _ in range(500)]
    texts += [None, "", "\n\n", "w " * 100_000, texts[0], "a\na"]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", None, "xx"]), "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == measured(text), repr(text)
        assert not (row["kept"] and row["base_failed"])
    assert judge_quality(docs.limit(0)).collect() == []


def prose(rng, lang, n):
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(3, 9)))
    return " ".join(rng.choice(FREQUENT[lang].split()) if rng.random() < 0.4 else word() for _ in range(n)).capitalize() + "."


def test_running_text_stays_and_noise_goes(spark):
    rng = random.Random(1)
    clean = [(i, prose(rng, lang, rng.randrange(60, 500)), lang, "clash") for i, lang in enumerate([*FREQUENT] * 50)]
    noisy = [(1000 + i, re.sub(r"( |$)", rng.choice(["%%% ", " | ", "*** "]), prose(rng, "en", 200)), "en", "clash") for i in range(20)]
    listed = [(2000 + i, " ".join(f"part{rng.randrange(10**6)}" for _ in range(300)), "fi", "clash") for i in range(10)]
    docs = spark.createDataFrame(clean + noisy + listed, SCHEMA)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(clean)


def test_common_words_are_those_in_most_texts_of_a_language(spark):
    rng = random.Random(2)
    texts = [(i, prose(rng, lang, 200), lang, "") for i, lang in enumerate(["en", "fi"] * 60)] + [(999, "once " * 5000, "en", ""), (1000, None, "fi", "")]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    expected = set()
    for lang in ("en", "fi"):
        having = Counter(word for _, text, own, _ in texts if own == lang for word in set((text or "").lower().split()))
        expected |= {word for word, _ in having.most_common(15)}
    found = set(common_words(docs, ["en", "fi"]).tolist())
    assert set(find_words(pa.array(sorted(expected))).hash.tolist()) <= found and len(found) <= 2 * COMMON_WORDS
    assert find_words(pa.array(["once"])).hash[0] not in found


def test_rare_languages_are_left_to_the_plain_rules(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, "en", 200), "en", "") for i in range(300)] + [(300, prose(rng, "fi", 200), "fi", ""), (301, prose(rng, "en", 200), None, "")]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).where("doc_id >= 300").collect()}
    assert found[300]["kept"] and found[300]["word_distance"] is None
    assert found[301]["kept"] and found[301]["word_distance"] < 0.2
