"""Phrases whose words stand together far more often than their parts do elsewhere.

Phrases are counted level by level. A phrase can only be frequent if the phrases one
word shorter at its start and its end are (Agrawal and Srikant, 1994). So every task
walks a trie of the frequent phrases from all text positions at once, and counts only
what goes on from there with another frequent phrase. Spark sums these counts over all
tasks. Texts are turned into word numbers once, so later levels read no text.

What is sent to every task is bounded: a dictionary or trie that would pass its bound is
split, and each part reads the texts again. The parts follow each other, and each is let
go before the next is made, so the driver never holds more than one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmaspend.functions.ranking import with_positions
from pharmaspend.llm.phrase_trie import PhraseTrie
from pharmaspend.llm.text import broadcast_if_small, checkpointed, stored_lean

# Lower case, and every mark or line break that ends a piece of text as a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
STOP = b"."
DICTIONARY_WORDS = 1_000_000
TRIE_PHRASES = 2_000_000
COUNTED_WORDS = 500_000  # different words that a task holds before it hands on their counts
POSITIONS = 2_000_000  # walked at a time
HELD_PHRASES = 1_000_000  # counted phrases that a task holds before it hands them on


def _tokens(text: str | None) -> list[bytes]:
    """Words of a text, with a full stop between its pieces."""
    return (text or "").encode().translate(FOLDED).replace(STOP, b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def summed() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != STOP]
        langs, words, numbers = zip(*rows, strict=True) if rows else ((), (), ())
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())],
            ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            counts[lang.as_py()].update(_tokens(text.as_py()))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield summed()
    yield summed()


def _dictionaries(words: pa.Table) -> dict[str, dict[bytes, int]]:
    """The number of each word, by language."""
    own = {lang: words.filter(pc.equal(words["lang"], lang)) for lang in words["lang"].unique().to_pylist()}
    return {lang: dict(zip(rows["word"].to_pylist(), rows["number"].to_pylist(), strict=True)) for lang, rows in own.items()}


def _number_words(texts: DataFrame, words: DataFrame, dictionary_words: int) -> DataFrame:
    """``numbers`` of every text: 32-bit word numbers in order, 0 for rare words, piece ends and the text's end."""
    context = texts.sparkSession.sparkContext
    texts = texts.withColumn("numbers", F.lit(None).cast("binary"))
    parts = 1 + max(words.count() - 1, 0) // dictionary_words
    for part in range(parts):
        shared = context.broadcast(words.where(F.pmod("number", F.lit(parts)) == part).select(
            "lang", F.col("word").cast("binary").alias("word"), "number").toArrow())
        last = part == parts - 1

        def numbered(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            known = _dictionaries(shared.value)
            for batch in batches:
                rows = []
                for lang, text, earlier in zip(*batch.columns, strict=True):
                    tokens = _tokens(text.as_py())
                    numbers = np.zeros(len(tokens) + 1, np.int32)
                    numbers[:-1] = np.fromiter(map(known.get(lang.as_py(), {}).get, tokens, repeat(0)), np.int32, len(tokens))
                    if earlier.is_valid:
                        numbers |= np.frombuffer(earlier.as_py(), np.int32)
                    rows.append(numbers.tobytes())
                kept = [] if last else list(batch.columns[:2])
                yield pa.RecordBatch.from_arrays([*kept, pa.array(rows, pa.binary())], batch.schema.names[2 - len(kept):])

        texts = checkpointed(texts.mapInArrow(numbered, "numbers binary" if last else "lang string, text string, numbers binary"))
        shared.destroy()
    return texts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers of many texts in a row, about ``POSITIONS`` at a time."""
    held, size = [], 0
    for batch in batches:
        for numbers in batch.column(0):
            held.append(numbers.as_py())
            size += len(held[-1]) // 4
            if size >= POSITIONS:
                yield np.frombuffer(b"".join(held), np.int32)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.int32)


def _longer_phrases(texts: DataFrame, shorter: DataFrame | None, length: int, least_count: int, trie_phrases: int) -> DataFrame:
    """``words`` and ``a`` of the phrases of ``length`` words that occur ``least_count`` times; ``shorter`` are those one word shorter."""
    context, columns = texts.sparkSession.sparkContext, [f"w{i}" for i in range(length)]
    parts = 1 if shorter is None else 1 + shorter.count() // trie_phrases
    frequent = None
    for part in range(parts):
        shared = None
        if shorter is not None:
            listed = (shorter.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part)
                      .select(*(F.get("words", F.lit(i)).alias(f"w{i}") for i in range(length - 1))).toArrow())
            shared = context.broadcast(PhraseTrie(np.column_stack([column.to_numpy() for column in listed.columns])))

        def counts(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            held: list[tuple[np.ndarray, ...]] = []

            def summed() -> pa.RecordBatch:
                keys, times, *words = map(np.concatenate, zip(*held, strict=True))
                if len(held) > 1:
                    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
                    times, words = np.bincount(place, times).astype(np.int64), [word[first] for word in words]
                held.clear()
                return pa.RecordBatch.from_arrays([*map(pa.array, words), pa.array(times)], [*columns, "a"])

            for numbers in _runs(batches):
                if len(numbers) < length:
                    continue
                # The state of each position: the frequent phrase, one word shorter, that starts there.
                states = numbers.astype(np.int64) if shared is None else shared.value.states(numbers, length - 1)
                goes_on = (states[:-1] > 0) & (numbers[length - 1:] > 0)
                if parts == 1:
                    goes_on &= states[1:] > 0
                at = np.flatnonzero(goes_on)
                keys, first, times = np.unique(states[at] << 32 | numbers[at + length - 1], return_index=True, return_counts=True)
                at = at[first]
                held.append((keys, times, *(numbers[at + i] for i in range(length))))
                if sum(len(part[0]) for part in held) >= HELD_PHRASES:
                    yield summed()
            if held:
                yield summed()

        # A phrase is counted only in the part that holds its start, so the parts' sums are whole.
        found = stored_lean(texts.mapInArrow(counts, ", ".join(f"{c} int" for c in columns) + ", a bigint")
                            .groupBy(*columns).agg(F.sum("a").alias("a")).where(F.col("a") >= least_count)
                            .select(F.array(*columns).alias("words"), "a"))
        frequent = found if frequent is None else frequent.unionByName(found)
        if shared is not None:
            shared.destroy()
    return frequent


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = 30, max_words: int = 4,
                     dictionary_words: int = DICTIONARY_WORDS, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``least_count`` times in a language.

    Returns the phrases (``words``, an array of word numbers, and their count ``a``), the
    words behind the numbers (``number, lang, word``), and ``n``, the number of all words
    of each ``lang``. Null texts are empty; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored_lean(texts.mapInArrow(_count_words, "lang string, word string, n bigint")
                         .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    words = checkpointed(with_positions(counts.where(F.col("n") >= least_count), [F.asc("lang"), F.asc("word")], "number")
                         .withColumn("number", F.col("number").cast("int")))
    numbers = _number_words(texts, words, dictionary_words)
    phrases, shorter = words.select(F.array("number").alias("words"), F.col("n").alias("a")), None
    for length in range(2, max_words + 1):
        shorter = _longer_phrases(numbers, shorter, length, least_count, trie_phrases)
        phrases = phrases.unionByName(shorter)
    return phrases, words.select("number", "lang", "word"), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = 30, max_words: int = 4,
                 absorbed_percent: int = 80, top: int = 2000, **bounds: int) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Cutting a phrase in two gives ``2000000 * a / (l + r)``, rounded down, with the
    counts of the phrase and of its two parts. The lowest cut is the phrase's score. A
    phrase that mostly occurs within one longer phrase (``absorbed_percent`` of the time)
    is left out. Ties go by count, then by text. Repeated documents count each time; a
    language without a frequent phrase has no rows.
    """
    phrases, words, totals = frequent_phrases(docs, text_col, lang_col, least_count, max_words, **bounds)
    several = phrases.where(F.size("words") > 1)
    part = lambda side: phrases.select(F.col("words").alias(f"{side}_words"), F.col("a").alias(side))
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    # Decimals, because the product can pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    scored = (cuts.join(part("l"), F.slice("words", F.lit(1), F.col("cut")) == F.col("l_words"))
              .join(part("r"), F.slice("words", F.col("cut") + 1, F.size("words")) == F.col("r_words"))
              .groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")))
    within = (several.where(F.size("words") > 2)
              .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
              .groupBy(F.slice("words", F.col("start"), F.col("length")).alias("words")).agg(F.max("a").alias("longer")))
    free = scored.join(within, "words", "left").where(~F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False)))
    spelled = (free.select("*", F.posexplode("words").alias("at", "number")).join(broadcast_if_small(words), "number")
               .groupBy("words", "a", "lowest", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
               .withColumn("phrase", F.array_join("spelling.word", " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), F.asc("phrase"))
    return (spelled.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
