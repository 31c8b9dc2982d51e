"""Hard negatives against a brute-force search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pharmaspend.llm.hard_negatives import hard_negatives
from pharmaspend.llm.queries import mined_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, anchor_id string"


def _rows(groups: int, size: int, seed: int = 5) -> list[tuple]:
    """Whole-number vectors around a few centres, so that scores tie and labels meet."""
    draw = random.Random(seed)
    centres = [[draw.randrange(-9, 10) for _ in range(12)] for _ in range(groups)]
    rows = []
    for i in range(groups * size):
        vector = [float(x + draw.randrange(-2, 3)) for x in centres[i % groups]]
        rows.append((i, draw.randrange(3), vector, "clash"))
    return rows


def _brute_force(rows, anchors, positives=5, negatives=5, percent=80):
    out = []
    for a, label, vector, _ in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, kind, other, _ in rows if i != a)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(n, i) for n, i, kind in scored if kind != label and percent * -top <= 100 * -n <= 100 * -top]
            out += [(a, positive, rank, i, -top, -n) for rank, (n, i) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, anchor_rows", [(10_000, 10_000), (50, 7)])
def test_negatives_match_brute_force(spark, shard_rows, anchor_rows):
    rows = _rows(6, 40)
    rows += [(1000 + i, i % 2, rows[0][2], "clash") for i in range(30)]  # copies of one vector under two labels
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, anchor_rows=anchor_rows)
    want = _brute_force(rows, {row[0] for row in rows if row[0] % 10 == 0})
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 300


def test_rows_that_cannot_be_compared_take_no_part(spark):
    sound = _rows(2, 10)
    odd = [(None, 1, [1.0] * 12, ""), (900, None, [9.0] * 12, ""), (901, 1, None, ""), (902, 1, [], ""),
           (903, 1, [None] + [9.0] * 11, ""), (904, 1, [float("nan")] + [9.0] * 11, ""),
           (905, 1, [float("inf")] + [9.0] * 11, ""), (906, 1, [9.0] * 11, ""), (0, 7, [9.0] * 12, "")]
    found = hard_negatives(spark.createDataFrame(sound + odd, SCHEMA), F.lit(True)).collect()
    assert sorted(map(tuple, found)) == _brute_force(sound, {row[0] for row in sound})
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_mined_table_has_whole_scores_and_moved_labels(spark, tmp_path):
    vectors = [(100, [0.5, 0.25], 3), (1, [0.5, 0.2501], 3), (7, [0.5, 0.24], 2), (14, [0.4999, 0.25], 3), (2, [-0.5, 0.0], 4)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    # Vector 7 moves to label 3, vector 14 to label 4; only 14 lies in a window.
    assert [tuple(row) for row in mined_negatives(spark, str(tmp_path)).orderBy("positive_id").collect()] == [
        (100, 1, 1, 14, 128 * 128 + 64 * 64, 127 * 128 + 64 * 64), ]
