"""Changes and conflicts of vehicle details on made-up histories."""

from motorlens.operators.details import detail_changes, record_conflicts
from motorlens.schemas import CLEAN_COLUMNS, CLEAN_LISTING_SCHEMA


def _rows(spark, *rows):
    filled = [{name: "N/A" for name in CLEAN_COLUMNS} | {"price": None, "year": None, "mileage": None} | row
              for row in rows]
    return spark.createDataFrame([tuple(row[name] for name in CLEAN_COLUMNS) for row in filled], CLEAN_LISTING_SCHEMA)


def test_changes_past_gaps_repeats_and_late_days(spark):
    def day(number, **fields):
        return {"url": "u", "extract_date": f"2024-01-{number:02}"} | fields

    history = _rows(
        spark, day(9, mileage=90, color="Żółty"), day(1, mileage=900, color="żółty", model="K2"), day(1, mileage=1000),
        day(3), day(4, color="Czarny", mileage=900), day(4, color="biały"), day(4, color="biały"), day(5, model="k2 "),
        day(5, color=""), {"url": "v", "extract_date": "2024-01-02", "color": "x"})
    found = sorted(map(tuple, detail_changes(history.repartition(3)).collect()))
    assert found == [
        ("u", "color", "2024-01-04", "2024-01-01", "żółty", "biały"),
        ("u", "color", "2024-01-09", "2024-01-04", "biały", "żółty"),
        ("u", "mileage", "2024-01-09", "2024-01-04", "900", "90"),
        ("u", "model", "2024-01-05", "2024-01-01", "k2", "k2 ")]


def test_one_conflict_for_every_field(spark):
    numbers = {"price": (9, 10), "year": (2019, 2020), "mileage": (100, 20)}
    key = {"url": "u", "extract_date": "2024-01-01"}
    fields = [name for name in CLEAN_COLUMNS if name not in key]
    records = [key | {name: numbers.get(name, ("a", "A"))[0] for name in fields},
               key | {"price": 10_000}, key | {"url": "only stored"}]
    pages = [key | {name: numbers.get(name, ("a", "A"))[1] for name in fields}, key | {"color": "B", "price": 11},
             key | {"extract_date": "2024-01-02", "color": "other day"}]
    found = {row["field"]: (row["record_value"], row["page_value"]) for row in record_conflicts(
        _rows(spark, *records, *records), _rows(spark, *pages, *pages[:1])).collect()}
    assert found == {name: tuple(map(str, numbers.get(name, ("a", "A")))) for name in fields}


def test_shared_or_unstated_values_are_no_conflict(spark):
    key = {"url": "u", "extract_date": "2024-01-01"}
    records = _rows(spark, key | {"color": "a", "year": 2019}, key | {"color": "b", "model": ""})
    pages = _rows(spark, key | {"color": "c", "model": "K2"}, key | {"color": "b"})
    assert record_conflicts(records, pages).count() == 0
