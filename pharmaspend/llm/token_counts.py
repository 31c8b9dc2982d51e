"""Exact token counts at every word end of a text, for truncation and budget questions.

The tokenizer never joins characters across a space, so the count of a prefix is
the count of the prefix one word shorter plus the new word's tokens. One running
sum over a text answers every later question: how long is it, does it fit, how
many words fit into a budget. Nothing is encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.text import whole_text

VOCABULARY = "word_bpe_49k.json"
# Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class WordCounts(dict):
    """Tokens per word, counted by the tokenizer library when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self[word] = len(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        return n


_counts: dict[str, WordCounts] = {}


def _word_counts(path: str | None) -> WordCounts:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path not in _counts:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        _counts[path] = WordCounts(path)
    return _counts[path]


def token_prefixes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   vocabulary: str | None = None) -> DataFrame:
    """``id``, ``n_bytes`` and ``prefix_tokens`` of every text, one row per input row.

    ``prefix_tokens[i]`` is the token count of the text up to the end of its
    word ``i`` (words end at a space). Null and empty texts have one empty word.
    ``vocabulary`` is a tokenizers file; each worker looks in ``TOKENIZER_DIR``
    by default. Begin and end tokens are not counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_counts(vocabulary)
        for batch in batches:
            sums, sizes, ends = [], [], [0]
            for text in batch.column(1):
                text = text.as_py()
                parts = text.split(b" ")
                sums.append(np.cumsum(np.fromiter(map(words.__getitem__, parts), np.int32, len(parts)), dtype=np.int32))
                sizes.append(len(text))
                ends.append(ends[-1] + len(parts))
            prefixes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sums or [[]]), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), prefixes], ["id", "n_bytes", "prefix_tokens"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).cast("binary").alias("text"))
            .mapInArrow(count, "id bigint, n_bytes bigint, prefix_tokens array<int>"))


def n_tokens(prefix_tokens: str | Column = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def words_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """How many of the text's words fit into ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda tokens: tokens <= budget))
