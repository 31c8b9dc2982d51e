"""From raw documents to training pieces: drop toxic texts and copies, mix the sources, encode.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspend.llm.exact_dedup import exact_duplicates
from pharmaspend.llm.pieces import encoded_pieces
from pharmaspend.llm.queries import TOXIC_FROM, toxicity_model
from pharmaspend.llm.simhash import near_duplicates
from pharmaspend.llm.source_mix import mixed_documents
from pharmaspend.llm.toxicity import toxicity
from pharmaspend.session import checkpoint_dir
from pharmaspend.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates(docs, carry=tuple(docs.columns)).where("kept").select("row.*").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest identifier."""
    groups = near_duplicates(docs, shingle_words=3, max_distance=3)
    others = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document in the mix, and its two best segmentations."""
    return encoded_pieces(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
