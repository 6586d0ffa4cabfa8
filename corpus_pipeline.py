"""From crawled documents to training tokens, in five written stages.

Bad documents go, one of each group of near copies stays, personal data is
replaced, sources are mixed to their target weights, and what remains is
encoded.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm import mixing, passage_quality, piece_codec, shingle_join, surrogates
from motorlens.llm.queries import GOOD_QUALITY, surrogate_key
from motorlens.session import shared_dir
from motorlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = passage_quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = passage_quality.score_quality(docs, model, COLUMNS, "_score")
    return scored.where(F.col("_score") >= GOOD_QUALITY).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id.

    Documents without a doc_id can't be told apart and stay.  Of repeated
    rows one stays.
    """
    groups = shingle_join.similar_groups(docs)
    kept = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    first = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.col("source").asc_nulls_last())
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    return rows.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").select(COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, surrogate_key()).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out by chance so that small sources weigh more."""
    rates = mixing.repetition_rates(docs, mixing.tempered_weights(docs))
    return mixing.replicate(docs, rates).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and the SentencePiece ids of every document."""
    return piece_codec.encode_texts(docs, keep=["doc_id", "source"])


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("replace_personal_data", replace_personal_data),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each writes below the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = shared_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
