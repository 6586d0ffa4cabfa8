"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a job first.  Beyond the limit the
    DataFrame is returned unmarked and Spark plans a shuffle join (which
    adaptive execution may still turn into a broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
