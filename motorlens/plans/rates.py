"""Exchange-rate jobs over landed rate responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.session import shared_dir
from motorlens.sources import rates, tables


def _payloads(spark, tables_dir):
    return tables.rate_payloads(spark, tables_dir)


def rate_payload_validation(spark: SparkSession, tables_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Verdict of every landed rate response; unusable ones written apart.

    Responses whose verdict is not 'ok' go to a quarantine Parquet table
    (a fresh folder unless ``quarantine_path`` is given).
    """
    payloads = _payloads(spark, tables_dir)
    path = quarantine_path or shared_dir(spark, "rate-quarantine")
    rates.quarantined_payloads(payloads).write.mode("overwrite").parquet(path)
    return rates.validate_payloads(payloads)


def rate_table_rates(spark: SparkSession, tables_dir: str, table: str = "a") -> DataFrame:
    """Current rates of one table from its newest valid response."""
    return rates.rate_table_rates(_payloads(spark, tables_dir), table)


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per table, effective date and currency from all valid responses."""
    return rates.rate_history(_payloads(spark, tables_dir))


def rate_daily_changes(spark: SparkSession, tables_dir: str, table: str = "a") -> DataFrame:
    """Day-over-day change of each currency's mid in the daily table."""
    return rates.rate_daily_changes(rates.rate_history(_payloads(spark, tables_dir)), table)
