"""The curated listings dataset: Parquet partitioned by year and producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from motorlens.schemas import LISTING_COLUMNS, LISTING_SCHEMA, PARTITION_COLUMNS


def write_partitioned(df: DataFrame, path: str,
                      partition_columns: list[str] | None = None) -> None:
    """Write ``df`` partitioned by the given columns, replacing the whole dataset.

    Rows are rebalanced by the partition columns first, so each folder
    gets few files; adaptive execution splits a hot (year, producer)
    over several tasks instead of sending it to one.
    """
    cols = partition_columns or PARTITION_COLUMNS
    (
        df.hint("rebalance", *cols)
        .write.partitionBy(*cols)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str, *extra: StructField) -> DataFrame:
    """Read the curated dataset with partition columns from folder names.

    The schema is fixed, so partition values are never type-inferred;
    an empty producer and a NULL year both read back as NULL.  ``extra``
    names further columns that were stored with the listings.
    """
    schema = StructType([*LISTING_SCHEMA.fields, *extra])
    return spark.read.schema(schema).parquet(path).select(*LISTING_COLUMNS, *(field.name for field in extra))


def as_read_back(listings: DataFrame) -> DataFrame:
    """The rows a write and read-back of ``listings`` gives, without the I/O.

    Partition folders cannot hold an empty string, so an empty producer
    becomes NULL; everything else is unchanged.
    """
    return listings.withColumn(
        "producer", F.when(F.col("producer") != "", F.col("producer"))
    ).select(*LISTING_COLUMNS)
