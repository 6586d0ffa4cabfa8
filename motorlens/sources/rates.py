"""Exchange-rate responses: validation, current table and history.

A response body is a JSON array whose first element is a rate table
object with ``effectiveDate`` and a ``rates`` array of ``{code, mid}``
entries, mid being PLN per unit.  Bodies are parsed with Spark's VARIANT
functions so that a ``mid`` given as a JSON string can be told apart from
a number.  Rate payload tables are small (one row per fetched response),
so these jobs are cheap; they still run as ordinary distributed plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date

_NUMERIC_VARIANT = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"

# Verdicts of payload validation, in the order they are tested.
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
EMPTY = "empty"
REPEATED_CODE = "repeated_code"
NO_MID = "no_mid"
OK = "ok"


def entry_code(e: Column) -> Column:
    return F.try_variant_get(e, "$.code", "string")


def entry_mid(e: Column) -> Column:
    """The entry's mid when it is a JSON number, else NULL."""
    raw = F.try_variant_get(e, "$.mid", "variant")
    return F.when(
        F.schema_of_variant(raw).rlike(_NUMERIC_VARIANT),
        F.try_variant_get(e, "$.mid", "double"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed pieces of each body and its validation verdict.

    Adds ``entries`` (array of variant, the first table's rates),
    ``effective_date`` (text), ``rates`` (entry count), ``verdict`` and
    ``valid``.  A payload is valid (usable as a rate table) when its
    verdict is 'ok' or 'no_mid'.
    """
    verdict = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_ERROR))
        .when(F.col("_doc").isNull(), F.lit(NOT_JSON))
        .when(F.col("entries").isNull() | (F.size("entries") == 0), F.lit(EMPTY))
        .when(F.size(F.array_distinct("_codes")) < F.size("_codes"), F.lit(REPEATED_CODE))
        .when(~F.col("_has_mid"), F.lit(NO_MID))
        .otherwise(F.lit(OK))
    )
    doc = F.col("_doc")
    return (
        payloads.withColumn("_doc", F.when(whole_json(F.col("body")), F.try_parse_json("body")))
        .withColumn("entries", F.try_variant_get(doc, "$[0].rates", "array<variant>"))
        .withColumn("effective_date", F.try_variant_get(doc, "$[0].effectiveDate", "string"))
        .withColumn("_codes", F.filter(F.transform("entries", entry_code),
                                       lambda c: c.isNotNull()))
        .withColumn("_has_mid", F.exists("entries", lambda e: entry_mid(e).isNotNull()))
        .withColumn("rates", F.when(F.col("entries").isNotNull(), F.size("entries")))
        .withColumn("verdict", verdict)
        .withColumn("valid", F.col("verdict").isin(OK, NO_MID))
        .drop("_doc", "_codes", "_has_mid")
    )


def whole_json(text: Column) -> Column:
    """True if all of ``text`` is one JSON value.

    The parser stops after the first value.  Text that follows it breaks at
    least one of an array and an object around the whole.
    """
    return (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload: payload_id, rate_table, verdict, rates, effective_date."""
    return parse_payloads(payloads).select(
        "payload_id", "rate_table", "verdict",
        F.col("rates").cast("int").alias("rates"), "effective_date",
    )


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that must not be used for conversion, with their verdict."""
    return parse_payloads(payloads).where(F.col("verdict") != OK).select(
        "payload_id", "rate_table", "status", "body", "fetched_at", "verdict"
    )


def _latest_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the latest fetched_at per key, ties to the greater payload_id."""
    order = F.struct("fetched_at", "payload_id")
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*cols), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def _explode_entries(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode("entries").alias("_pos", "_entry")).select(
        "*",
        entry_code(F.col("_entry")).alias("code"),
        entry_mid(F.col("_entry")).alias("mid"),
    )


def rate_table_rates(payloads: DataFrame, table: str = "a") -> DataFrame:
    """Current rates of one table: code, mid, effective_date, payload_id.

    The newest valid payload of the table (latest fetched_at, ties to the
    greater payload_id), one row per entry of its rates.  No valid payload
    gives no rows.
    """
    valid = (
        parse_payloads(payloads.where(F.col("rate_table") == F.lit(table)))
        .where("valid")
        .select("rate_table", "payload_id", "fetched_at", "entries", "effective_date")
    )
    latest = _latest_by(valid, ["rate_table"])
    return _explode_entries(latest).select(
        "code", "mid", "effective_date", "payload_id"
    )


def rate_history(payloads: DataFrame) -> DataFrame:
    """Rates per table, effective date and code from all valid payloads.

    Per (rate_table, effective date) the latest valid payload wins.  Only
    entries with a numeric mid give rows; effective dates must be
    'yyyy-MM-dd'.
    """
    valid = (
        parse_payloads(payloads)
        .where("valid")
        .where(F.col("effective_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
        .withColumn("effective_day", date_text_to_date("effective_date"))
        .where(F.col("effective_day").isNotNull())
        .select("rate_table", "effective_day", "payload_id", "fetched_at", "entries")
    )
    latest = _latest_by(valid, ["rate_table", "effective_day"])
    return (
        _explode_entries(latest)
        .where(F.col("mid").isNotNull())
        .select("rate_table", F.col("effective_day").alias("effective_date"), "code", "mid")
    )


def rate_daily_changes(history: DataFrame, table: str = "a") -> DataFrame:
    """Day-over-day change of each code's mid within one table."""
    from pyspark.sql import Window

    w = Window.partitionBy("code").orderBy("effective_date")
    prev_date = F.lag("effective_date").over(w)
    prev_mid = F.lag("mid").over(w)
    return (
        history.where(F.col("rate_table") == F.lit(table))
        .select("code", "effective_date", "mid",
                prev_date.alias("previous_date"), prev_mid.alias("previous_mid"))
        .withColumn("change_pct",
                    F.lit(100.0) * (F.col("mid") - F.col("previous_mid")) / F.col("previous_mid"))
    )
