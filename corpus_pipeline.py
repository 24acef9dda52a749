"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next one: a lost executor costs one stage at
most. ``folder`` has the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import passage_quality, private_spans, repeated_passages, sequence_packing, simhash_trie
from panelcast.plans.session import materialize

ROW_KEY = "__row_key"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the passage quality model rejects."""
    model = passage_quality.train(docs, spark.read.parquet(os.path.join(folder, "labels.parquet")))
    scored = passage_quality.with_quality(docs, model, "quality_score")
    return scored.filter(passage_quality.accepted(F.col("quality_score"))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every near-copy group: that of smallest id, a null id
    only where the group has no other.

    Ids may be null or repeated, so rows are told apart by a key of their own.
    It is written with them: rows read again need not get the same number.
    """
    rows = materialize(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "near_copy_rows")
    groups = simhash_trie.near_copies(rows, id_column=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    kept = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min_by(ROW_KEY, order).alias(ROW_KEY))
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that stand in an earlier place."""
    return _counted(repeated_passages.remove_repeats(docs), docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _counted(private_spans.mask_private(docs, private_spans.train(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return sequence_packing.pack(docs, sequence_packing.tokenizer_definition())


def _counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and a text length that fits."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", remove_repeated_passages),
    ("private data", mask_private_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
