"""Price effects against a library's least squares, and rows that don't determine them."""

import numpy as np
import pytest

from motorlens.operators.price_drivers import price_drivers

COLUMNS = ("producer string, price_PLN double, year int, mileage long, mileage_unit string, no_accident string, "
           "extract_date string")


def _row(producer, price, age=5, mileage=10_000, record="Tak", unit="km", day="2024-03-01"):
    return (producer, price, 2024 - age if age is not None else None, mileage, unit, record, day)


def _found(spark, rows):
    return {row["producer"]: tuple(row)[1:] for row in price_drivers(spark.createDataFrame(rows, COLUMNS)).collect()}


@pytest.mark.parametrize("longest", [300_000, 10 ** 13])
def test_same_as_a_library_fit(spark, longest):
    draw = np.random.default_rng(6)
    rows = [_row("Vendra", float(np.exp(draw.normal(11, 1))), int(draw.integers(0, 20)), int(draw.integers(0, longest)),
                 str(draw.choice(["Tak", "N/A"]))) for _ in range(500)]
    rows += rows[:50]
    found = _found(spark, rows)["Vendra"]
    design = np.array([[1, 2024 - row[2], row[3] / longest, row[5] == "Tak"] for row in rows], float)
    slopes = np.linalg.lstsq(design, np.log([row[1] for row in rows]), rcond=None)[0][1:]
    slopes[1] *= 10_000 / longest
    assert found == (550, *(pytest.approx(100 * np.expm1(slope), rel=1e-6) for slope in slopes))
    scaled = _found(spark, [(row[0], row[1] * 4.3, *row[2:]) for row in rows])["Vendra"]
    assert scaled == pytest.approx(found, rel=1e-6)


def test_effects_that_the_rows_do_not_determine(spark):
    alike = [_row("Same", 100.0 + i, 3 + i, 10_000 * (3 + i), "Tak" if i % 2 else "N/A") for i in range(9)]
    one_record = [_row("Clean", 100.0 + i, i * i, 1000 * i) for i in range(9)]
    ignored = [_row("None", None), _row("None", 0.0), _row("None", 9.0, None), _row("None", 9.0, mileage=None),
               _row("None", 9.0, unit="mi"), _row("None", 9.0, day="N/A"), _row(None, 9.0)]
    assert _found(spark, alike + one_record + [_row("One", 5.0)] + ignored) == {
        "Same": (9, None, None, None), "Clean": (9, None, None, None), "One": (1, None, None, None)}
