"""Jobs of (spark, folder): each applies one operator to its whole table and
returns its results in compact form, texts and ids as digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (byte_pairs, collocations, cross_parsing, filter_audit, line_cleaning, main_text, passage_quality,
                           phrase_fingerprints, private_spans, repeated_passages, sequence_packing, shard_balance, simhash_trie)
from panelcast.llm.columns import SPACES


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_text(_table(spark, folder, "pages"), main_text.trained_labeller())


def line_cleaning_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's words and lines, and whether it stays."""
    return line_cleaning.clean_lines(_table(spark, folder, "documents")).drop("clean_text")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts per kind of fixed
    form, a digest of those spans, and all spans as kind:start:end."""
    docs = _table(spark, folder, "documents")
    found = private_spans.private_spans(docs, private_spans.train(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in private_spans.PATTERNS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", F.sort_array("more"))).alias("spans"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the decoded bytes."""
    return byte_pairs.token_ids(_table(spark, folder, "documents"), byte_pairs.default_ranks(), digest_only=True)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model trained on four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    model = passage_quality.train(docs, _table(spark, folder, "labels"))
    scored = passage_quality.with_quality(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", passage_quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         passage_quality.accepted(F.col("score")).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash_trie.near_copies(_table(spark, folder, "documents"))


def phrase_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited version of it."""
    return phrase_fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return sequence_packing.pack(_table(spark, folder, "documents"), sequence_packing.tokenizer_definition())


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of near equal bytes."""
    placed = shard_balance.balanced_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    trimmed = F.regexp_replace(F.coalesce("text", F.lit("")), rf"^{SPACES}|{SPACES}\z", "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.regexp_replace(trimmed, SPACES, " "), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by cross-parsing, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    found = cross_parsing.with_language(docs.select("doc_id", "text"), cross_parsing.train(docs))
    return found.select("doc_id", cross_parsing.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def ranked_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words per language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, in every order, per language."""
    return filter_audit.interactions(filter_audit.failed_filters(_table(spark, folder, "documents")), _table(spark, folder, "labels"))
