"""Phrases against a brute-force count, and the trie against plain sets."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from pharmaspend.llm.collocations import _number_words, collocations
from pharmaspend.llm.phrase_trie import PhraseTrie


def _texts(seed: int = 3) -> list[tuple]:
    """Made-up rows: random words with a few fixed phrases, marks, line breaks and odd values between them."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(25)] + ["Été", "no break", "x-1", "日本"]
    fixed = ["New York city hall", "red herring", "by and large", "w1 w2"]
    rows = [(None, "en"), ("", "en"), (" \t", None), ("...", "de"), ("alone", "de")]
    for i in range(240):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randrange(1, 60))]
        text = "".join(part + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]) for part in parts)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    return rows + rows[10:14] * 3


def _brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in kept.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        ranked = []
        for p, a in kept.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("bounds", [{}, {"dictionary_words": 7, "trie_phrases": 20}])
def test_phrases_match_brute_force(spark, bounds):
    rows = _texts()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, word string").repartition(5)
    for least, top in [(4, 2000), (8, 10)]:
        got = collocations(docs, least_count=least, top=top, **bounds).collect()
        assert sorted(map(tuple, got)) == _brute_force(rows, least, top)


def test_tables_without_phrases_give_no_rows(spark):
    schema = "text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("one two " * 10, "en")], schema)).count() == 0


def test_a_large_dictionary_stays_small_while_it_is_sent(spark):
    words = spark.range(1, 200_001).select(F.col("id").cast("int").alias("number"), F.lit("en").alias("lang"), F.concat(F.lit("w"), "id").alias("word"))
    texts = spark.createDataFrame([("en", "w7 w200000 other"), ("de", "w7")], "lang string, text string")
    tracemalloc.start()
    numbered = _number_words(texts, words, 1_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(np.frombuffer(row["numbers"], np.int32).tolist() for row in numbered.collect()) == [[0, 0], [7, 200_000, 0, 0]]
    assert peak < 10_000_000


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    phrases = np.unique(draw.zipf(1.4, (3000, 3)).clip(max=400), axis=0)
    text = draw.zipf(1.4, 20_000).clip(max=420).astype(np.int32)
    text[draw.random(len(text)) < 0.05] = 0
    states = PhraseTrie(phrases).states(text, 3)
    known = {tuple(phrase) for phrase in phrases.tolist()}
    windows = [tuple(text[i:i + 3].tolist()) for i in range(len(text) - 2)]
    assert [state > 0 for state in states] == [window in known for window in windows]
    by_state = defaultdict(set)
    for state, window in zip(states.tolist(), windows, strict=True):
        if state:
            by_state[state].add(window)
    assert all(len(found) == 1 for found in by_state.values())
