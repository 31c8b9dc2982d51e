"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in ``d`` bits have bit counts, taken per two-bit
segment, whose Manhattan distance is at most ``d``. The segments form bands; of
``d + 3`` bands at least three must then agree in all their counts, so an equality
join on every choice of three bands finds each linked pair. Every candidate is
checked on its whole fingerprint. Equal fingerprints are joined before this step,
and each bucket gives a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmaspend.llm.components import connected_components
from pharmaspend.llm.text import checkpointed, whole_text

SEED = 42
LOW_BITS = 0x5555555555555555
AGREEING_BANDS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    votes, over = np.zeros(64, np.int64), len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(shingle, SEED) for shingle in shingles), np.uint64, over)
    for part in range(0, over, 1 << 16):
        octets = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > over, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (bigint) of every row; null texts count as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), whole_text(text_col).cast("binary").alias("text"))
            .mapInArrow(hashed, "id bigint, fingerprint bigint"))


def band_masks(max_distance: int) -> list[int]:
    """One mask per choice of agreeing bands; 32 segments of two bits make ``max_distance + 3`` bands."""
    count = max_distance + AGREEING_BANDS
    edges = [round(band * 32 / count) for band in range(count + 1)]
    bands = [sum(3 << 2 * segment for segment in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(bands, AGREEING_BANDS)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def spanning_links(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same distinct fingerprints as all links of a bucket do."""
    left = members.view(np.uint64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = left[near]
                yield from ((int(at.view(np.int64)), int(to)) for to in found.view(np.int64))
                queue.extend(found)
                left = left[~near]


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (``left``, ``right``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Buckets arrive sorted, so a task holds the fingerprints of one bucket and one batch.
    """
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in _with_end(batches):
            now = rest if batch is None else np.concatenate(
                [rest, np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])], axis=1)
            starts = np.flatnonzero(np.r_[True, (now[:2, 1:] != now[:2, :-1]).any(axis=0)]) if now.shape[1] else np.array([0])
            ends = np.r_[starts[1:], now.shape[1]]
            if batch is not None:  # the last bucket may go on in the next batch
                rest, starts, ends = now[:, starts[-1]:], starts[:-1], ends[:-1]
            links = [link for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True)
                     for link in spanning_links(now[2, a:b], max_distance)]
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["left", "right"])

    # The two bits of a segment count 0, 1 or 2: one differs from the other, or both are set.
    bits, beside, low = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(LOW_BITS)
    counts = bits.bitwiseXOR(beside).bitwiseAND(low).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(beside).bitwiseAND(low), 1))
    masks = F.array(*(F.struct(F.lit(i).alias("bands"), F.lit(_signed(mask)).alias("mask"))
                      for i, mask in enumerate(band_masks(max_distance))))
    return (prints.select("fingerprint").distinct()
            .select("fingerprint", counts.alias("counts"), F.explode(masks).alias("key"))
            .select(F.col("key.bands").alias("bands"), F.col("counts").bitwiseAND(F.col("key.mask")).alias("bucket"),
                    "fingerprint")
            .repartition("bands", "bucket").sortWithinPartitions("bands", "bucket")
            .mapInArrow(linked, "left bigint, right bigint").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints link at ``max_distance`` or fewer differing bits.
    ``component_id`` is the smallest identifier that a document reaches over
    links, itself included. Texts without words have fingerprint zero and link
    like any other. Null identifiers never name a
    component unless it has no other.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_links(prints, max_distance), "left", "right")
    root = F.coalesce("component", "fingerprint")
    rooted = first.join(groups, first["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", root.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
