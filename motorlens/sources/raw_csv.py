"""Raw offer records as a CSV folder, the hand-over between crawl and transform.

Values are page text and may hold quotes, commas, newlines, padding and
non-ASCII letters.  The writer quotes and escapes them the RFC 4180 way
and keeps white space; the reader uses the same settings, reads records
that span lines, and never infers types.  An empty string reads back as
NULL, as it does in every CSV reader that has no separate empty marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.schemas import RAW_COLUMNS, RAW_LISTING_SCHEMA

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_raw_csv(records: DataFrame, path: str, files: int | None = None) -> None:
    """Write the fifteen raw columns in order, replacing earlier output.

    Output is one file per task of the input.  A CSV with line breaks inside
    values can't be split within a file, so ``files`` may name a larger
    number of files to spread the records over.
    """
    records = records.select(*RAW_COLUMNS)
    if files:
        records = records.repartition(files)
    (
        records
        .write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV folder with the fixed fifteen-string schema."""
    return (
        spark.read.schema(RAW_LISTING_SCHEMA)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
