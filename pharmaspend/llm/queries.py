"""The operators applied to whole tables, with a digest of what each one finds.

Every function takes a session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspend.llm.collocations import collocations
from pharmaspend.llm.embedding_links import embedding_links
from pharmaspend.llm.exact_dedup import exact_duplicates
from pharmaspend.llm.hard_negatives import hard_negatives
from pharmaspend.llm.licenses import license_matches
from pharmaspend.llm.personal_data import FORMS, personal_data
from pharmaspend.llm.pieces import encoded_pieces
from pharmaspend.llm.simhash import near_duplicates
from pharmaspend.llm.source_mix import source_mix
from pharmaspend.llm.token_counts import n_tokens, token_prefixes, words_within
from pharmaspend.llm.toxicity import toxicity, train_toxicity
from pharmaspend.llm.url_filter import UrlRule, url_verdicts
from pharmaspend.sources.tables import read_table

TOKEN_LIMIT = 2048
TOXIC_FROM = 0.7
URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def _fold(key: str, folds: int):
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document.

    ``base_labels`` come from the base phrases alone, ``labels`` from all rules.
    ``score`` says how explicit the best match is: 0 without one, 0.4 for a
    plain name, up to 1 for a licence tag.
    """
    found = license_matches(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    own, all_of = F.transform("base", lambda hit: hit["label"]), F.transform("matches", lambda hit: hit["label"])
    starts = F.transform("base", lambda hit: hit["start"])
    explicit = F.array_max(F.transform("matches", lambda hit: (hit["priority"] + 1) / 5.0))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(own).alias("base_labels"), joined(F.concat(own, all_of)).alias("labels"),
        F.greatest(F.coalesce(explicit, F.lit(0.0)), F.when(F.size("base") > 0, 0.4).otherwise(0.0)).alias("score"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with its two best segmentations and their scores."""
    return encoded_pieces(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, whether it exceeds the limit, and how many of its words fit."""
    counted = token_prefixes(read_table(spark, data_dir, "documents"))
    return counted.select(
        F.col("id").alias("doc_id"), "n_bytes", n_tokens().cast("bigint").alias("n_tokens"),
        (n_tokens() > TOKEN_LIMIT).alias("over_limit"), words_within(TOKEN_LIMIT).alias("words_within_limit"))


def document_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3).select(
        F.col("id").alias("doc_id"), "fingerprint", "component_id")


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """The toxicity model, learned from the labels of two thirds of the documents."""
    return train_toxicity(docs, labels.where(_fold("doc_id", 3) != 1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", (F.coalesce(_fold("doc_id", 3), F.lit(0)) == 1).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each vector; one vector of each group is kept."""
    return embedding_links(read_table(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the source mix takes from each document."""
    return source_mix(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Components are rounded down to whole 256ths, so scores are exact. Every
    seventh vector moves on to the next of the ten labels, which puts close
    vectors under different labels.
    """
    whole = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", whole).alias("embedding"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0).withColumns(
        {score: F.col(score).cast("bigint") for score in ("positive_score", "negative_score")})


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: how much of each kind, and where.

    Spans read ``kind:start:end``. ``base_sha256`` is taken of those found by
    pattern, ``spans`` also lists the words that give an entity away.
    """
    found = personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, FORMS), F.sha2(F.array_join(written("base"), ","), 256).alias("base_sha256"),
        F.array_join(written(F.concat("base", "terms")), ",").alias("spans"))
