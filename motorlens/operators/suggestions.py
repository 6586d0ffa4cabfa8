"""Closest known names for requests that name a car nobody sells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.operators.cleaning import MISSING_TEXT
from motorlens.operators.saved_searches import valid_searches


def name_catalogue(clean: DataFrame) -> DataFrame:
    """producer, model and rows of every pair of stated names."""
    stated = [F.col(name).isNotNull() & ~F.col(name).isin("", MISSING_TEXT) for name in ("producer", "model")]
    return clean.where(stated[0] & stated[1]).groupBy("producer", "model").agg(F.count(F.lit(1)).alias("rows"))


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column) -> Column:
    """length, number and text of one of ``pieces`` equal parts of a name of ``length``.

    ``shift`` moves the place where the part is read; NULL outside of the text.
    """
    start = F.floor(number * length / pieces).cast("int")
    size = F.floor((number + 1) * length / pieces).cast("int") - start
    at = start + shift
    return F.when((at >= 0) & (at + size <= F.length(text)) & (length >= 0),
                  F.struct(length.alias("length"), number.alias("number"), F.substr(text, at + 1, size).alias("text")))


def suggest_names(searches: DataFrame, catalogue: DataFrame, most: int = 2) -> DataFrame:
    """search_id, suggested_producer, suggested_model and distance of unknown names.

    One row for every valid request whose producer and model, as typed, are
    no pair of the catalogue.  The distance is the number of characters to
    insert, delete or replace in both names, in lower case.  Ties go to the
    pair with more rows, then to the smaller names.  Beyond ``most`` changes
    nothing is suggested.

    ``most`` changes leave one of ``most`` + 1 equal parts of a name as it
    was, moved by ``most`` characters at most.  Names are compared only if
    they share such a part, so requests never meet the whole catalogue.
    """
    unknown = valid_searches(searches).select("search_id", "producer", "model").join(
        catalogue, ["producer", "model"], "left_anti")

    def compared(names: DataFrame) -> DataFrame:
        producer = F.lower(F.substring_index(F.trim("producer"), " ", 1))
        model = F.lower(F.trim("model"))
        return names.withColumns({"_p": producer, "_m": model, "_both": F.concat_ws("\n", producer, model)})

    def numbers(name: str, low: int, high: int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high))).alias(name)

    both = F.col("_both")
    known = compared(catalogue).select("*", numbers("_number", 0, most)).select(
        F.col("producer").alias("suggested_producer"), F.col("model").alias("suggested_model"), "rows",
        F.col("_p").alias("_known_p"), F.col("_m").alias("_known_m"),
        _piece(both, F.length(both), F.col("_number"), most + 1, F.lit(0)).alias("_piece"))
    typed = compared(unknown.select("producer", "model").distinct())
    for name, low, high in (("_number", 0, most), ("_longer", -most, most), ("_shift", -most, most)):
        typed = typed.select("*", numbers(name, low, high))
    typed = typed.select("producer", "model", "_p", "_m", _piece(
        both, F.length(both) + F.col("_longer"), F.col("_number"), most + 1, F.col("_shift")).alias("_piece")).distinct()

    distance = F.levenshtein("_p", "_known_p") + F.levenshtein("_m", "_known_m")
    order = F.struct(distance.alias("distance"), (-F.col("rows")).alias("_rows"), "suggested_producer", "suggested_model")
    best = typed.join(known, "_piece").where(distance <= most).groupBy("producer", "model").agg(
        F.min(order).alias("_best"))
    return unknown.join(best, ["producer", "model"], "left").select(
        "search_id", "_best.suggested_producer", "_best.suggested_model", "_best.distance")
