"""Whole-table jobs over crawled documents, pages and vectors.

Every function takes the session and the folder of the landed tables and
returns one result for the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import (
    block_neighbours, filter_audit, hard_negatives, impact_search, language_id, main_text, mixing,
    passage_quality, phrase_index, piece_codec, repeats, shingle_join, surrogates,
)
from motorlens.sources.tables import read_table

# Scores from which a document counts as good.
GOOD_QUALITY = 0.3
REPEAT_BYTES = 200


def _fold(folds: int) -> Column:
    """A document's fold for held-out accuracy, from the check sum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def surrogate_key() -> str:
    """The key in SURROGATE_KEY; without one, a new key that only this run knows."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the other folds' labelled texts."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_id.train(documents.where(_fold(4) != 2), language_id.vocabulary())
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return language_id.predict_language(documents, model, held_out.alias("held_out"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every landed page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the other folds' labels."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    model = passage_quality.train(documents, labels)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    scored = passage_quality.score_quality(
        documents.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked and decoded again."""
    return piece_codec.encode_texts(read_table(spark, tables_dir, "documents"))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key())


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    documents = read_table(spark, tables_dir, "documents")
    rates = mixing.repetition_rates(documents, mixing.tempered_weights(documents))
    return mixing.replicate(documents, rates)


def top_vector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer scores for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return impact_search.top_scores(vectors, F.col("vec_id") % 100 == 0, 10)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return block_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur elsewhere."""
    documents = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    changed = repeats.find_repeats(documents, REPEAT_BYTES).select(
        "text_id", (F.octet_length("kept")).cast("long").alias("n_kept"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("sha"))
    # Shorter texts can't hold a repeat and have no row there.
    short = F.when(size < REPEAT_BYTES, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_id"), size.alias("n_bytes"), short.alias("own"))
        .join(changed, "text_id", "left")
        .select("doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
                F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
                F.coalesce("own", "sha").alias("kept_sha256"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, ten words at a time."""
    index = phrase_index.build_index(read_table(spark, tables_dir, "documents"))
    passages = phrase_index.find_items(index, read_table(spark, tables_dir, "benchmark"), words=10)
    return phrase_index.contamination(index, passages).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from every language, in each of their 120 orders."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.text_failures(read_table(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit_filters(
        judged.withColumn("lang", F.coalesce("lang", F.lit(""))), "lang",
        {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copied"},
        {"good_lost": "good", "toxic_lost": "toxic"})


def vector_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", "embedding", moved.alias("label"), (F.col("vec_id") % 100 == 0).alias("is_anchor"))
    return hard_negatives.mine_negatives(vectors)
