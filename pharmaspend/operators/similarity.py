"""Similar-price search: line embeddings, cosine top-k per seed, and side-by-side comparison.

An embedding is a line's principal components followed by an L2-normalised
hashed bag of its feature-text tokens (the default encoder, which needs no model
weights). Search scores every stored vector against a bounded batch of seeds,
keeps each task's k best per seed, then the global k best with a per-seed
window limit, and retries without bounds for seeds that found nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, Normalizer, Tokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pharmaspend.functions.ranking import with_positions
from pharmaspend.operators.features import FEATURE_COLUMNS, feature_table, feature_text, pca_projection, standardize
from pharmaspend.session import stored

TEXT_DIMENSIONS = 384
ENCODER_BATCH = 256  # texts that a supplied encoder gets at a time
# Seeds scored in one pass; more seeds are processed in further passes of this size.
SEED_BATCH = 2000


def text_vectors(texts: DataFrame, dimensions: int = TEXT_DIMENSIONS, encoder: Callable[[], Callable] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """A vector of each ``text``, as ``array<double>``; by default hashed, unit-length token counts.

    ``encoder`` puts a model of your own in their place. It is called once in each
    Python worker, to load the model, and returns a function from an array of texts
    to a matrix with one row per text. ``keep`` names columns to pass on.
    """
    if encoder is not None:
        encode = predict_batch_udf(encoder, return_type=ArrayType(DoubleType()), batch_size=ENCODER_BATCH)
        return texts.select("record_id", *keep, encode("text").alias("text_vector"))
    tokens = Tokenizer(inputCol="text", outputCol="_tokens").transform(texts)
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions).transform(tokens)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(hashed)
    return unit.select("record_id", *keep, vector_to_array("_unit").alias("text_vector"))


def record_embeddings(lines: DataFrame, k: int = 8, dimensions: int = TEXT_DIMENSIONS,
                      encoder: Callable[[], Callable] | None = None) -> DataFrame:
    """Searchable vectors: ``record_id``, ``embedding`` (k components then text vector), price, time.

    The text vectors are those of :func:`text_vectors`, which explains ``encoder``.

    The feature table feeds the principal axes, the projection and the text, so
    it is kept once in executor memory (spilling to disk); it is deterministic,
    so a lost block is recomputed to the same rows. Each step passes on what the
    next ones need, so the wide vectors are never shuffled. Lines without a
    ``record_id`` can't be found again and have no vector.
    """
    features = feature_table(lines, ["price_ts"]).persist(StorageLevel.MEMORY_AND_DISK)
    inputs = ["price_ts", *FEATURE_COLUMNS]
    pcs = pca_projection(standardize(features, keep=inputs), k, inputs)
    own = ["price_ts", "unit_price", *[c for c in pcs.columns if c.startswith("pc")]]
    vectors = text_vectors(feature_text(pcs, own), dimensions, encoder, own)
    return vectors.where(F.col("record_id").isNotNull()).select("record_id", F.concat(F.array(*own[2:]), F.col("text_vector")).alias("embedding"), "unit_price", "price_ts")


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Store the vectors as a Parquet table, replacing an earlier version."""
    vectors.write.mode("overwrite").parquet(path)


def _bounded(vectors: DataFrame, lo, hi, start, end) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("unit_price") >= lo)
    if hi is not None:
        cond = cond & (F.col("unit_price") <= hi)
    if start is not None:
        cond = cond & (F.col("price_ts") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        nxt = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col("price_ts") < F.lit(nxt).cast("timestamp_ntz"))
    return vectors.where(cond)


def _top_k(candidates: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """Cosine of every candidate with every seed of a batch; the k best per seed.

    The batch (at most ``SEED_BATCH`` seeds, checked by the caller) is collected
    once and shipped with the task closure as a normalised matrix. Each Arrow
    batch of candidates is scored with one matrix product. A task sorts only what
    can still enter its k best per seed, and only those leave it; a per-seed window
    limit then picks the global k best from those few rows.
    """
    rows = seeds.select("seed_id", "vec").collect()
    if not rows:
        return candidates.sparkSession.createDataFrame(
            [], "seed_id long, match_id long, score double, match_rank int")
    seed_ids = np.array([r["seed_id"] for r in rows], dtype="int64")
    mat = np.array([r["vec"] for r in rows], dtype="float64")
    norms = np.linalg.norm(mat, axis=1)
    unit = np.divide(mat, norms[:, None], out=np.zeros_like(mat), where=norms[:, None] > 0)

    def score(batches):
        best = [(np.zeros(0, "int64"), np.zeros(0))] * len(seed_ids)
        least = np.full(len(seed_ids), -np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.stack(pdf["embedding"].to_numpy()).astype("float64")
            vn = np.linalg.norm(vecs, axis=1)
            sims = (unit @ vecs.T) / np.where(vn > 0, vn, np.nan)
            sims[norms == 0] = np.nan
            ids = pdf["record_id"].to_numpy(dtype="int64")
            order_key = np.where(np.isnan(sims), -np.inf, sims)
            for j, row in enumerate(order_key):
                at = np.flatnonzero(row >= least[j])
                if not len(at):
                    continue
                own_ids, own = np.concatenate([best[j][0], ids[at]]), np.concatenate([best[j][1], sims[j, at]])
                key = np.where(np.isnan(own), -np.inf, own)
                idx = np.lexsort((own_ids, -key))[:k]
                best[j] = own_ids[idx], own[idx]
                if len(idx) == k:
                    least[j] = key[idx[-1]]
        yield pd.DataFrame({"seed_id": np.repeat(seed_ids, [len(found) for found, _ in best]),
                            "match_id": np.concatenate([found for found, _ in best]),
                            "score": np.concatenate([own for _, own in best])})

    local = candidates.select("record_id", "embedding").mapInPandas(
        score, "seed_id long, match_id long, score double")
    w = Window.partitionBy("seed_id").orderBy(F.desc_nulls_last("score"), F.asc("match_id"))
    return (local.withColumn("match_rank", F.row_number().over(w))
            .where(F.col("match_rank") <= k))


def similar_records(vectors: DataFrame, seed_ids: DataFrame, k: int = 10, lo: float | None = None,
                    hi: float | None = None, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """For each seed ``record_id``, the k most cosine-similar stored vectors within the bounds.

    Bounds filter the stored vectors, not the seeds, and the seed itself may be
    a match. A seed with no vector inside the bounds is searched again without
    them; ``bounded`` says which search produced the row.
    """
    seeds = (seed_ids.select(F.col("record_id").alias("seed_id")).distinct()
             .join(vectors.select(F.col("record_id").alias("seed_id"), "embedding"), "seed_id"))
    seeds = seeds.select("seed_id", F.col("embedding").alias("vec"))
    n_seeds = seeds.count()
    if n_seeds > SEED_BATCH:
        # Consecutive runs of SEED_BATCH seeds in record_id order, each searched in its own pass.
        numbered = with_positions(seeds, [F.asc("seed_id")], "_pos").withColumn(
            "_batch", F.floor((F.col("_pos") - 1) / SEED_BATCH)).drop("_pos")
        parts = [numbered.where(F.col("_batch") == b).drop("_batch")
                 for b in range((n_seeds + SEED_BATCH - 1) // SEED_BATCH)]
    else:
        parts = [seeds]
    found = None
    for part in parts:
        bounded = _top_k(_bounded(vectors, lo, hi, start, end), part, k).withColumn("bounded", F.lit(True))
        bounded = bounded.checkpoint(eager=True)
        missing = part.join(bounded.select("seed_id").distinct(), "seed_id", "left_anti")
        retried = _top_k(vectors, missing, k).withColumn("bounded", F.lit(False))
        both = bounded.unionByName(retried)
        found = both if found is None else found.unionByName(both)
    return found.select("seed_id", "match_id", "score", "match_rank", "bounded")


def compare_matches(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Each hit beside its seed: type, vendor, specification, grade and price, with differences.

    ``price_diff = match - seed``; ``price_diff_pct`` is that over the seed price
    times 100, and 0 when the seed price is 0. ``direction`` is higher, lower or
    equal.
    """
    cols = ["material_name", "material_type", "vendor_name", "specification", "material_grade",
            "unit_price"]
    # Hits are few beside the lines. Stored, they are small enough to be sent to them, so only lines with a hit are dealt out.
    matches = stored(matches)
    hit = matches.select(F.col("seed_id").alias("record_id")).union(matches.select("match_id")).distinct()
    lines = lines.join(hit, "record_id", "left_semi")
    seed = lines.select(F.col("record_id").alias("seed_id"), *[F.col(c).alias(f"seed_{c}") for c in cols])
    match = lines.select(F.col("record_id").alias("match_id"), *[F.col(c).alias(f"match_{c}") for c in cols])
    both = matches.join(seed, "seed_id").join(match, "match_id")
    diff = F.col("match_unit_price") - F.col("seed_unit_price")
    pct = F.when(F.col("seed_unit_price") == 0, F.lit(0.0)).otherwise(
        diff / F.col("seed_unit_price") * 100.0)
    direction = F.when(diff > 0, "higher").when(diff < 0, "lower").otherwise("equal")
    return both.select("seed_id", "match_id", "match_rank", "score",
                       *[F.col(f"seed_{c}") for c in cols], *[F.col(f"match_{c}") for c in cols],
                       diff.alias("price_diff"), pct.alias("price_diff_pct"), direction.alias("direction"))
