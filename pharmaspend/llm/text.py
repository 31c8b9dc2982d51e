"""Text expressions and joins shared by the training-data operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmaspend.session import checkpoint_dir, stored

# ASCII white space; words are the stretches between it.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"

# A table with at most this many rows may be sent whole to every task.
BROADCAST_ROWS = 100_000


def whole_text(column: str = "text") -> Column:
    """The text, or an empty string for null."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z to lower case; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, whatever executor is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_lean(df: DataFrame) -> DataFrame:
    """:func:`stored`, with the shuffle files behind the table deleted as soon as it is written."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return stored(df)
    finally:
        conf.set(setting, before)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast only if its counted rows stay within ``rows``.

    Larger tables come back as they are, and Spark joins them by shuffling.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
