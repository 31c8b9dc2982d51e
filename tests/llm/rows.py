"""Small tables for the training-data tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = ("the and of plant river stone light winter garden paper machine signal market window bridge "
         "copper forest engine harbour letter measure number orange pocket quarter silver table valley").split()

ODD_TEXTS = [None, "", " ", "\t\n", "a", "two words", "naïve café Ünïcode", "日本語 テキスト", "x" * 5000, "tab\tand\x0bvertical",
             "MIT License", "see the mit-license, and CC-BY 4.0", "emoji 🙂 here", "no\u00a0break", "<|endoftext|> inside"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.3) for _ in range(n))


def documents(spark, texts, sources=None):
    """Documents 0, 1, ... with a column that clashes with result names."""
    rows = [(i, text, (sources or ["a"] * len(texts))[i], "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score string")
