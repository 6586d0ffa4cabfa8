"""Run a Python function over Arrow batches and append what it returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


# Rows that are Python objects at the same time; texts can be long.
ROWS_AT_ONCE = 500


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def with_computed(rows: DataFrame, keep: Sequence[str], read: Sequence[str], fields: str,
                  start: Callable[[], Callable[..., Sequence]]) -> DataFrame:
    """The columns ``keep`` of ``rows``, unchanged, followed by computed ones.

    ``fields`` is the DDL of the new columns.  ``start`` is called once per
    task and returns a function that takes one Python list for each column
    in ``read`` and returns one sequence or Arrow array for each new column.  Rows keep
    their order and number; kept columns never leave Arrow, so their types
    and nulls survive.
    """
    source = rows.select(*keep, *(rows[name].alias(f"_in{i}") for i, name in enumerate(read)))
    new = T.StructType.fromDDL(fields)
    schema = T.StructType([T.StructField(f.name, f.dataType, True)
                           for f in source.schema.fields[:len(keep)] + new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        compute = start()
        for batch in (batch.slice(at, ROWS_AT_ONCE) for batch in batches
                      for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            columns = batch.columns
            added = compute(*(column.to_pylist() for column in columns[len(keep):]))
            arrays = [column.cast(types.field(i).type)
                      for i, column in enumerate(columns[:len(keep)])]
            for i, values in enumerate(added, len(keep)):
                kind = types.field(i).type
                arrays.append(values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(arrays, schema=types)

    return source.mapInArrow(run, schema)
