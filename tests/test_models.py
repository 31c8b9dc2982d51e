"""Features, principal components, anomalies, forecasts and price prediction."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pharmaspend.operators import anomaly, features, forecast, predict, similarity
from pharmaspend.operators.boosting import dealt_lines, fit_boosted_trees
from pharmaspend.sources.tables import load_lines, purchase_lines, read_table
from tests.builders import lines_frame


def test_category_codes_in_code_point_order(spark):
    rows = [{"vendor_name": v} for v in ["b", "B", "ä", None, "a"]]
    feats = features.feature_table(purchase_lines(lines_frame(spark, rows)))
    got = {r["record_id"]: r["vendor_idx"] for r in feats.collect()}
    order = sorted(["b", "B", "ä", "nan", "a"])
    assert got == {1: order.index("b"), 2: order.index("B"), 3: order.index("ä"), 4: order.index("nan"),
                   5: order.index("a")}


def test_feature_text_writes_python_floats(spark):
    rows = [{"unit_price": 0.00001, "po_amount": 1e16, "quantity_ordered": 3, "benchmark_price": 17.48}]
    feats = features.feature_table(purchase_lines(lines_frame(spark, rows)))
    text = features.feature_text(feats).first()["text"]
    assert "unit_price_1e-05" in text and "po_amount_1e+16" in text
    assert "quantity_ordered_3.0" in text and "benchmark_price_17.48" in text
    assert text.startswith("material_type_idx_0.0 vendor_idx_0.0")


def test_standardize_and_pca_match_numpy(spark, sf001):
    feats = features.feature_table(load_lines(spark, sf001))
    z = features.standardize(feats).checkpoint(eager=True)
    pcs = features.pca_projection(z, 8).orderBy("record_id").toPandas()
    zp = z.orderBy("record_id").toPandas()
    mat = zp[[c for c in zp.columns if c.startswith("z_")]].to_numpy()
    assert np.allclose(mat.mean(axis=0), 0, atol=1e-9)
    vals, vecs = np.linalg.eigh(np.cov(mat, rowvar=False, bias=True))
    order = np.argsort(-vals)
    for j in range(8):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(pcs[f"pc{j + 1}"].to_numpy(), mat @ v, atol=1e-6)


def test_embedding_lines_never_deals_them_out(spark, capsys):
    """Vectors and lines stay where they are: neither a join by a field with few values nor one by ``record_id``."""
    rows = [{"vendor_name": f"v{i % 3}", "unit_price": float(i), "price_ts": dt.datetime(2025, 1, 1 + i % 9)} for i in range(40)]
    lines = lines_frame(spark, rows)
    for frame in (features.standardize(features.feature_table(lines)), similarity.record_embeddings(lines)):
        frame.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "hashpartitioning" not in plan
        assert frame.count() == 40


def test_search_keeps_the_best_of_many_batches(spark):
    draw = np.random.default_rng(5)
    mat = draw.integers(-2, 3, (300, 4)).astype(float)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(mat)], "record_id long, embedding array<double>").coalesce(2)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        hits = similarity.similar_records(vectors.withColumns({"unit_price": F.lit(1.0), "price_ts": F.lit(None).cast("timestamp_ntz")}),
                                          vectors.where("record_id < 6").select("record_id"), k=7).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    norms = np.linalg.norm(mat, axis=1)
    for seed in range(6):
        got = [row["score"] for row in sorted(hits, key=lambda row: row["match_rank"]) if row["seed_id"] == seed]
        with np.errstate(invalid="ignore"):
            want = np.sort(np.nan_to_num(mat @ mat[seed] / norms / norms[seed], nan=-9))[::-1][:7]
        assert len(got) == 7 and np.allclose(np.nan_to_num(got, nan=-9), want)


def test_embeddings_search_finds_itself(spark, sf001):
    purchase = load_lines(spark, sf001)
    vectors = similarity.record_embeddings(purchase).checkpoint(eager=True)
    assert len(vectors.first()["embedding"]) == 8 + similarity.TEXT_DIMENSIONS
    seeds = vectors.orderBy("record_id").limit(3).select("record_id")
    hits = similarity.similar_records(vectors, seeds, k=10).collect()
    by_seed = {}
    for r in hits:
        by_seed.setdefault(r["seed_id"], []).append(r)
    assert len(by_seed) == 3 and all(len(v) == 10 for v in by_seed.values())
    for seed, rows in by_seed.items():
        best = min(rows, key=lambda r: r["match_rank"])
        assert best["score"] == pytest.approx(1.0)
        scores = [r["score"] for r in sorted(rows, key=lambda r: r["match_rank"])]
        assert scores == sorted(scores, reverse=True)


def test_search_retries_without_bounds(spark):
    vec = spark.createDataFrame(
        [(1, [1.0, 0.0], 5.0, dt.datetime(2024, 1, 1)), (2, [1.0, 0.1], 6.0, dt.datetime(2024, 1, 2)),
         (3, [0.0, 0.0], 7.0, dt.datetime(2024, 1, 3))],
        "record_id bigint, embedding array<double>, unit_price double, price_ts timestamp_ntz")
    seeds = spark.createDataFrame([(1,)], "record_id bigint")
    none_in = similarity.similar_records(vec, seeds, k=2, lo=100.0, hi=200.0).collect()
    assert [(r["match_id"], r["bounded"]) for r in sorted(none_in, key=lambda r: r["match_rank"])] == \
        [(1, False), (2, False)]
    inside = similarity.similar_records(vec, seeds, k=5, lo=6.0, hi=7.0).collect()
    assert {r["match_id"] for r in inside} == {2, 3} and all(r["bounded"] for r in inside)
    zero = [r for r in inside if r["match_id"] == 3][0]
    assert zero["score"] is None or math.isnan(zero["score"])


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(7)
    rows = [{"unit_price": float(p), "price_deviation_pct": float(d)}
            for p, d in zip(rng.normal(50, 2, 200), rng.normal(0, 1, 200))]
    rows += [{"unit_price": 500.0 + i, "price_deviation_pct": 40.0 + i} for i in range(10)]
    out = anomaly.price_anomalies(purchase_lines(lines_frame(spark, rows)), contamination=0.05)
    flagged = {r["record_id"] for r in out.where("is_anomaly").collect()}
    planted = set(range(201, 211))
    assert len(planted & flagged) >= 9 and len(flagged) <= 13


def test_isolation_forest_scores_tables_of_any_size(spark):
    out = anomaly.price_anomalies(purchase_lines(lines_frame(spark, [{}] * 9)))
    assert out.where("is_anomaly").count() == 0
    few = purchase_lines(lines_frame(spark, [{}] * 8 + [{"unit_price": 900.0, "price_deviation_pct": 80.0}]))
    assert [row["record_id"] for row in anomaly.price_anomalies(few, contamination=0.2).where("is_anomaly").collect()] == [9]
    assert anomaly.price_anomalies(few.limit(0)).count() == 0


def test_a_supplied_encoder_gives_the_text_vectors(spark):
    def load():
        return lambda texts: np.array([[len(text), text.count("a")] for text in texts], float)

    texts = spark.createDataFrame([(1, "banana"), (2, ""), (3, "pear")], "record_id bigint, text string")
    got = {row["record_id"]: row["text_vector"] for row in similarity.text_vectors(texts, encoder=load).collect()}
    assert got == {1: [6.0, 3.0], 2: [0.0, 0.0], 3: [4.0, 1.0]}


def test_forecast_follows_trend_and_season(spark):
    rows = []
    for i in range(36):
        month = dt.datetime(2022 + i // 12, i % 12 + 1, 15)
        amount = 1000.0 + 20.0 * i + 200.0 * math.sin(2 * math.pi * (i % 12) / 12)
        rows.append({"vendor_name": "V", "price_ts": month, "po_amount": amount})
    rows.append({"vendor_name": "Short", "price_ts": dt.datetime(2024, 1, 1), "po_amount": 5.0})
    rows.append({"vendor_name": "Short", "price_ts": dt.datetime(2024, 2, 1), "po_amount": 5.0})
    out = forecast.forecast_spend(purchase_lines(lines_frame(spark, rows)), by="vendor").toPandas()
    ahead = out[out["is_forecast"]].sort_values("ds")
    assert ahead.groupby("series_key").size().to_dict() == {"Short": 6, "V": 6}
    ahead = ahead[ahead["series_key"] == "V"]
    assert len(ahead) == 6
    expected = [1000.0 + 20.0 * i + 200.0 * math.sin(2 * math.pi * (i % 12) / 12) for i in range(36, 42)]
    assert np.allclose(ahead["yhat"].to_numpy(), expected, rtol=0.05)
    assert (ahead["yhat_lower"] <= ahead["yhat"]).all() and (ahead["yhat"] <= ahead["yhat_upper"]).all()


def test_backtest_sees_only_what_was_known(spark):
    months = [dt.datetime(2024 + i // 12, i % 12 + 1, 28, 23, 30) for i in range(24)]
    rows = [{"vendor_name": "Steady", "price_ts": month, "po_amount": 100.0 if i < 18 else 900.0} for i, month in enumerate(months)]
    rows += [{"vendor_name": "Late", "price_ts": months[20], "po_amount": 7.0}, {"vendor_name": "Once", "price_ts": months[3], "po_amount": 5.0}]
    lines = purchase_lines(lines_frame(spark, rows))
    out = forecast.forecast_backtest(lines)
    found = {(r["series_key"], r["cutoff"], r["ds"]): r for r in out.collect()}
    cutoffs = [dt.date(2024, 12, 31), dt.date(2025, 6, 30)]
    assert {(key, cutoff) for key, cutoff, _ in found} == {(key, cutoff) for key in ("Steady", "Once") for cutoff in cutoffs}
    assert len(found) == 24 and max(ds for *_, ds in found) == dt.date(2025, 12, 31)
    jump = found["Steady", cutoffs[1], dt.date(2025, 7, 31)]
    assert jump["yhat"] == pytest.approx(100, rel=0.1) and jump["actual"] == 900 and not jump["inside"]
    assert found["Once", cutoffs[1], dt.date(2025, 8, 31)]["actual"] == 0
    summary = forecast.backtest_summary(out).collect()
    assert sorted(r["months_ahead"] for r in summary) == [1, 2, 3, 4, 5, 6] and sum(r["forecasts"] for r in summary) == 24


def test_price_model_beats_mean_and_survives_reload(spark, sf001, scratch):
    purchase = load_lines(spark, sf001)
    errors = predict.holdout_errors(purchase, max_iter=15).first()
    assert errors["held_out_lines"] > 0 and errors["model_mae"] < errors["baseline_mae"]
    model = predict.fit_price_model(purchase, max_iter=10)
    predict.save_model(model, f"{scratch}/model")
    requests = read_table(spark, sf001, "price_requests")
    scored = predict.predict_prices(predict.load_model(f"{scratch}/model"), requests)
    assert scored.count() == requests.count()
    assert scored.where(F.isnan("predicted_price")).count() == 0
    ranked = predict.feature_importance(model, spark).collect()
    assert ranked and ranked[0]["importance_rank"] == 1
    assert [r["split_count"] for r in ranked] == sorted((r["split_count"] for r in ranked), reverse=True)


def test_price_trees_split_very_many_vendors(spark):
    # Made up for the test: every vendor delivers once, and the price depends on the last digit of its name.
    n = 100_000
    text = F.lit("x")
    lines = spark.range(n).select(
        text.alias("material_type"), F.concat(F.lit("Vendor "), "id").alias("vendor_name"), text.alias("specification"),
        text.alias("form"), text.alias("material_grade"), F.lit("Yes").alias("gmp_compliance"),
        F.lit(1).alias("quantity_ordered"), F.lit(dt.datetime(2025, 1, 1)).alias("price_ts"),
        (F.col("id") % 10 * 10.0).alias("unit_price"), F.col("id").alias("request_id"))
    started = time.monotonic()
    model = predict.fit_price_model(lines, max_iter=1, max_depth=2)
    assert time.monotonic() - started < 25  # a search that grows with the vendors' square takes minutes
    requests = lines.withColumns({"price_year": F.lit(2025), "price_month": F.lit(1)})
    found = predict.predict_prices(model, requests).groupBy(F.col("request_id") % 10).agg(
        F.min("predicted_price"), F.max("predicted_price")).collect()
    # The best two levels part 0 to 90 into halves, and each half into two and three (or three and two).
    means = {digit: low for digit, low, high in found if low == pytest.approx(high)}
    assert len(means) == 10 and len({round(m, 6) for m in means.values()}) == 4
    assert [means[d] for d in range(10)] == sorted(means.values()) and means[4] < 45 < means[5]


def test_price_trees_match_a_plain_search(spark):
    rng = np.random.default_rng(3)
    kind, size = rng.integers(0, 12, 400), rng.integers(0, 40, 400).astype(float)
    price = np.where(kind % 3 == 0, 5.0, 20.0) + size * (kind % 2) + rng.normal(size=400)
    rows = spark.createDataFrame(pd.DataFrame({"kind": kind.astype(float), "size": size, "price": price})).repartition(3)

    def tree(here, depth, rest):
        out = np.full(len(here), rest[here].mean())
        best = (1e-9, None)
        ranks = {k: rest[here][kind[here] == k].mean() for k in set(kind[here])}
        for values in (np.array([ranks[k] for k in kind[here]]), size[here]):
            for cut in sorted(set(values))[:-1]:
                left = values <= cut
                gain = rest[here].var() - sum(p.mean() * rest[here][p].var() for p in (left, ~left))
                best = max(best, (gain, left), key=lambda b: b[0])
        if depth and best[1] is not None:
            for side in (best[1], ~best[1]):
                out[side] = tree(here[side], depth - 1, rest)
        return out

    expected = tree(np.arange(400), 3, price)
    for _ in range(2):
        expected = expected + 0.2 * tree(np.arange(400), 3, price - expected)
    model = fit_boosted_trees(rows, ["kind", "size"], "price", {"kind": 13}, 64, max_iter=3, max_depth=3)
    assert model.predict([kind.astype(float), size]) == pytest.approx(expected)


def test_price_trees_sum_each_vendor_in_few_tasks(spark):
    # Made up for the test: 50 vendors, and half of all lines are from one of them.
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, 7.0).otherwise((F.col("id") % 50).cast("double")).alias("vendor"))
    parts = dealt_lines(rows.repartition(5), "vendor", 8).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("lines"), F.countDistinct("vendor").alias("vendors")).collect()
    assert len(parts) == 8 and max(part["lines"] for part in parts) < 2000
    assert sum(part["vendors"] for part in parts) <= 26 + 7


def test_comparing_hits_deals_out_only_their_lines(spark, capsys):
    lines = purchase_lines(lines_frame(spark, [{"vendor_name": f"v{i}", "unit_price": i + 1.0} for i in range(40)]), "material_name",
                           "material_type", "vendor_name", "specification", "material_grade", "unit_price")
    matches = spark.createDataFrame([(1, 2, 0.9, 1), (1, 40, 0.8, 2)], "seed_id long, match_id long, score double, match_rank int")
    compared = similarity.compare_matches(matches, lines)
    assert {(r["match_id"], r["seed_vendor_name"], r["match_vendor_name"], r["price_diff"]) for r in compared.collect()} == {
        (2, "v0", "v1", 1.0), (40, "v0", "v39", 39.0)}
    compared.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1].splitlines()
    assert sum("BroadcastHashJoin" in step and "LeftSemi" in step for step in plan) == 2
