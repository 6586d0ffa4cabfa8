"""The filter audit against applying all orders one document at a time."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from motorlens.llm.filter_audit import audit_filters, path_counts, text_failures


def test_paths_through_the_lattice():
    reach, leave = path_counts(3)
    assert reach == [1, 1, 1, 2, 1, 2, 2, 6] and leave == reach[::-1]


def test_every_order_as_applied_one_by_one(spark):
    # (part, fails x, fails y, fails z, good); repeated rows, nulls and an unmarked part
    rows = [("a", True, False, True, True), ("a", True, False, True, True), ("a", False, None, False, None),
            ("b", True, True, True, False), ("b", False, False, True, True), (None, False, True, None, None)] * 3
    table = spark.createDataFrame(rows, "site string, x boolean, y boolean, failed boolean, n boolean")
    found = audit_filters(table, "site", {"X": "x", "Y": "y", "Z": "failed"}, {"good_lost": "n"}).collect()
    expected, value = {}, Counter()
    for part in ("a", "b", None):
        for order in permutations(range(3)):
            left = [(row[1:4], row[4]) for row in rows if row[0] == part]
            everything = list(left)
            for step, i in enumerate(order, 1):
                gone = [row for row in left if row[0][i]]
                left = [row for row in left if not row[0][i]]
                name = "".join("XYZ"[j] for j in order)
                failing = sum(bool(fails[i]) for fails, _ in everything)
                alone = sum(bool(fails[i]) and sum(map(bool, fails)) == 1 for fails, _ in everything)
                before = failing - len(gone)
                expected[part, name, step] = (len(left), len(gone), before, alone, sum(bool(g) for _, g in gone))
                value[part, i] += len(gone)
    assert len(found) == 3 * 6 * 3
    for row in found:
        assert tuple(row)[3:8] == expected[row["part"], row["filter_order"], row["step"]]
        assert row["shapley"] == value[row["part"], "XYZ".index(row["filter_order"][row["step"] - 1])]


def test_text_failures(spark):
    many = " ".join(f"w{i}" for i in range(200))
    rows = [(1, many), (2, many), (3, "again " * 201), (4, "ABC $ " + many), (5, None), (6, ""), (7, " \t\x0b "),
            (None, many), (8, "Été")]
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in rows],
                                  "doc_id long, text string, lang string, copied string")
    failed = {row["doc_id"]: "".join(name[:2] for name in ("short", "repetitive", "shouting", "symbols", "copied")
                                     if row[name]) for row in text_failures(table).collect()}
    assert failed == {1: "", 2: "co", 3: "re", 4: "sy", 5: "sh", 6: "shco", 7: "sh", None: "", 8: "sh"}


def test_empty_table_and_too_many_filters(spark):
    table = spark.createDataFrame([], "part string, x boolean")
    assert audit_filters(table, "part", {"X": "x"}, {}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(table.withColumn("y", F.lit(True)), "part", {str(i): "x" for i in range(9)}, {})
