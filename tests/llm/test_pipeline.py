"""The document pipeline from end to end on small rows."""

from __future__ import annotations

from rows import ODD_TEXTS, documents, prose

import corpus_pipeline


def test_stages_drop_copies_and_keep_clean_documents(spark, scratch):
    clean = [prose(seed, 200) for seed in range(40)]
    near = clean[0].replace(clean[0].split()[9], "edited", 1)
    texts = clean + [clean[1], near] + ODD_TEXTS
    documents(spark, texts, ["a", "b"] * 28 + ["a"]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == set(range(len(texts)))
    assert 40 not in kept[1] and set(range(40)) <= kept[1]
    assert set(range(40)) <= kept[2]
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.where("not round_trip").count() == 0
    assert encoded.where("length(best_pieces) > 0").count() == encoded.where("n_pieces > 0").count() > 0
    assert encoded.where("next_pieces is not null and next_pieces <> best_pieces").count() == encoded.where("next_score is not null").count() > 0
    assert {r["doc_id"] for r in encoded.collect()} <= kept[2]
