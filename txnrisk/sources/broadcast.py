"""Size-checked broadcast hints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import scratch_path


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count runs over the small side only; ``stored_broadcast`` suits a side
    that is costly to compute. A larger side is returned unmarked, so the
    optimizer and adaptive execution pick a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stored_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``bounded_broadcast`` of rows that take work to compute: they are written once, then counted and joined as stored."""
    path = scratch_path(df.sparkSession, "small-side")
    df.write.parquet(path)
    return bounded_broadcast(df.sparkSession.read.schema(df.schema).parquet(path), max_rows)
