"""Name suggestions against comparing every request with every pair of names."""

import random

from motorlens.operators.suggestions import name_catalogue, suggest_names

SEARCH = ("search_id long, producer string, model string, min_year long, max_year long, min_price long, "
          "max_price long")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def _expected(searches, listings):
    catalogue = {}
    for pair in listings:
        if not {*pair} & {"", "N/A", None}:
            catalogue[pair] = catalogue.get(pair, 0) + 1
    out = {}
    for number, producer, model in searches:
        if (producer, model) in catalogue:
            continue
        first, second = producer.strip(" ").split(" ")[0].lower(), model.strip(" ").lower()
        best = min(((_distance(first, p.lower()) + _distance(second, m.strip(" ").lower()), -n, p, m)
                    for (p, m), n in catalogue.items()), default=(9,))
        out[number] = (best[2], best[3], best[0]) if best[0] <= 2 else (None, None, None)
    return out


def _found(spark, searches, listings):
    rows = spark.createDataFrame([(*row, 1900, 2999, 0, 0) for row in searches], SEARCH)
    known = name_catalogue(spark.createDataFrame(listings, "producer string, model string"))
    return {row[0]: tuple(row)[1:] for row in suggest_names(rows, known).collect()}


def test_same_as_comparing_everything(spark):
    draw = random.Random(4)

    def name(letters="abż", most=4):
        return "".join(draw.choices(letters, k=draw.randint(1, most)))

    listings = [(name(), name()) for _ in range(150)] + [("Grand", "Tavor X"), ("GRAND", "tavor x"), ("x" * 90, "y" * 90)]
    listings += listings[:40] + [("", "ab"), ("ab", "N/A"), (None, "ab")]
    searches = [(i, name("abżA", 6), name("abż ", 6)) for i in range(300)]
    searches += [(400, " grand tavor", "tavor x "), (401, "Grand", "Tavor X"), (402, " ", " "), (403, " ", "a"),
                 (404, "x" * 89, "y" * 30 + "z" + "y" * 59), (405, "x" * 87, "y" * 90), (406, "a", "ab"), (407, "a", "ab")]
    expected = _expected(searches, listings)
    found = _found(spark, searches, listings)
    assert found == expected
    assert found[404] == ("x" * 90, "y" * 90, 2) and found[405] == (None, None, None) and 401 not in found
    assert {row[2] for row in found.values()} == {0, 1, 2, None}


def test_empty_catalogue_and_refused_requests(spark):
    assert _found(spark, [(1, "a", "b"), (2, "", "b"), (3, "a", None)], [("N/A", "b")]) == {1: (None, None, None)}
