"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one from the words that
toxic texts share and ordinary ones lack, one from the commonest ordinary words.
Every window of a text (a word with its blanks, at most ``WINDOW`` bytes) is
compressed with both. A window that gets shorter with the toxic dictionary than
with the ordinary one speaks for toxicity; the gains of the text's two strongest
windows become a probability through a logistic curve calibrated on labelled
texts that the dictionaries have not seen.

Bytes are widened to four-byte codes first, because zstandard spends about as much
on a match as on a short word.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import BLANKS, broadcast_if_small, checkpointed, lower_ascii, whole_text

WINDOW = 64
DICTIONARY_BYTES = 4096
LEVEL = 19
REMEMBERED_WINDOWS = 1_000_000
CODES = np.random.default_rng(1).integers(0, 256, (256, 4), dtype=np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary words of both classes and the calibration curve."""

    toxic: bytes
    ordinary: bytes
    slope: float
    offset: float


def _widened(text: bytes) -> bytes:
    return CODES[np.frombuffer(text, np.uint8)].tobytes()


class WindowGains(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, per window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        def compressor(words: bytes):
            content = zstandard.ZstdCompressionDict(_widened(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False)

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        wide = _widened(b" " + window + b" ")
        short = len(self.toxic.compress(wide))
        # Without a match the toxic side is longer than the window and can't win.
        gain = self[window] = 0 if short > len(wide) else max(0, len(self.ordinary.compress(wide)) - short)
        return gain


def text_gain(text: bytes, gains: WindowGains) -> int:
    """The gains of the two strongest different windows; 0 for a text without words."""
    windows = set(text.lower().split())
    for word in [word for word in windows if len(word) > WINDOW]:
        windows.remove(word)
        windows.update(word[i:i + WINDOW] for i in range(0, len(word), WINDOW))
    return sum(nlargest(2, map(gains.__getitem__, windows)))


_gains: dict[tuple[bytes, bytes], WindowGains] = {}


def _window_gains(toxic: bytes, ordinary: bytes) -> WindowGains:
    if (toxic, ordinary) not in _gains:
        _gains.clear()
        _gains[toxic, ordinary] = WindowGains(toxic, ordinary)
    return _gains[toxic, ordinary]


def text_gains(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    """:func:`text_gain` of a text column without nulls."""
    @F.pandas_udf("bigint")
    def gain(texts: pd.Series) -> pd.Series:
        gains = _window_gains(toxic, ordinary)
        return pd.Series([text_gain(bytes(text), gains) for text in texts], dtype="int64")

    return gain(text.cast("binary"))


def _dictionary(words: list[str]) -> bytes:
    """The words, most telling last: nearer content is cheaper to refer to."""
    kept, size = [], 0
    for word in words:
        size += len(word.encode()) + 1
        if size > DICTIONARY_BYTES:
            break
        kept.append(word.encode())
    return b" " + b" ".join(reversed(kept)) + b" "


def _curve(counts: list[tuple[int, int, int]]) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic fit to ``(gain, toxic, ordinary)`` counts."""
    gain, yes, no = (np.array(side, float) for side in zip(*counts, strict=True))
    x, at = np.stack([gain, np.ones_like(gain)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (yes - (yes + no) * p) - 1e-2 * at
        bend = (x * ((yes + no) * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows_per_class: int = 10_000,
                   least_evidence: float = 8.0, least_ratio: float = 20.0) -> ToxicityModel | None:
    """Fit dictionaries and calibration on about ``rows_per_class`` labelled texts of each class.

    The sample is chosen by a hash of the identifier. Half of it supplies the
    dictionaries. A word counts once per class and word before it, so copies of a
    text add nothing. Telling words are ``least_ratio`` times as frequent in toxic
    texts, with at least ``least_evidence`` nats against chance. The other half
    calibrates. Returns None unless both classes and a telling word are present.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("marked_id"), F.col(label_col).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("marked_id"), F.lit(1_000_000)) / 1e6
    rate = F.when(F.col("label") == 1, rows_per_class / sizes[1]).otherwise(rows_per_class / sizes[0])
    chosen = broadcast_if_small(checkpointed(marked.where(draw < rate).dropDuplicates(["marked_id"])))
    sample = checkpointed(docs.join(chosen, F.col(id_col) == F.col("marked_id")).select(
        "label", whole_text(text_col).alias("text"),
        (F.pmod(F.crc32(F.col("marked_id").cast("string")), F.lit(2)) == 0).alias("fits")))

    fitting = sample.where("fits")
    split = F.split(lower_ascii(F.col("text")), BLANKS)
    pairs = (fitting.select("label", split.alias("words"))
             .select("label", F.inline(F.transform("words", lambda word, i: F.struct(
                 word.alias("word"), F.when(i > 0, F.get("words", i - 1)).alias("before")))))
             .where((F.col("word") != "") & (F.length("word") <= WINDOW)).distinct())
    words = checkpointed(pairs.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    all_toxic, all_ordinary = words.agg(*(F.coalesce(F.sum(side), F.lit(0)) for side in ("toxic", "ordinary"))).first()
    share, expected = F.col("toxic") / (F.col("toxic") + F.col("ordinary")), all_toxic / max(1, all_toxic + all_ordinary)
    surprise = lambda seen, usual: F.when(seen > 0, seen * F.log(seen / max(usual, 1e-9))).otherwise(0.0)
    evidence = (F.col("toxic") + F.col("ordinary")) * (surprise(share, expected) + surprise(1 - share, 1 - expected))
    telling = words.where(
        (F.col("toxic") >= 3) & (evidence >= least_evidence)
        & (F.col("toxic") * all_ordinary > least_ratio * (F.col("ordinary") + 0.5) * all_toxic))
    top = lambda rows, by: [row["word"] for row in rows.orderBy(F.desc(by), "word").limit(DICTIONARY_BYTES).collect()]
    toxic = top(telling, "toxic")
    if not toxic:
        return None
    pair = _dictionary(toxic), _dictionary(top(words.where("ordinary > 0"), "ordinary"))

    kept = sample.where("not fits")
    gains = kept.select("label", text_gains(F.col("text"), *pair).alias("gain"))
    counted = gains.groupBy("gain").agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()
    return ToxicityModel(*pair, *_curve([tuple(row) for row in counted] or [(0, 0, 1)]))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that a text is toxic. Null counts as empty; without a model it is 0."""
    if model is None:
        return F.lit(0.0)
    gain = text_gains(F.coalesce(text, F.lit("")), model.toxic, model.ordinary)
    return 1 / (1 + F.exp(-(F.lit(model.slope) * gain + F.lit(model.offset))))
