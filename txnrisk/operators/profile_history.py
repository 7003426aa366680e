"""What the card profile store said about a card at any moment, from the versioned cell writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import epoch_micros
from txnrisk.operators.before import HOUR_MICROS
from txnrisk.schema import PROFILE_QUALIFIERS

CELLS = [c for _, c in PROFILE_QUALIFIERS]


def profile_history(cells: DataFrame) -> DataFrame:
    """One row per key and longest span of time in which its profile stays the same; the last span has no end.

    Of several writes to a cell at one time the greatest ``put_id`` shows. Repeated writes and writes of the value that a
    cell has already start no span. A key's first write starts one, also if it fills no known cell. A key's writes are
    followed within an hour and then over the hours, so that a busy key isn't sorted in one task.
    """
    # A cell is wrapped in a struct: no struct means no write, while a written value may be NULL.
    written = [F.max_by(F.struct("value"), F.when(F.col("qualifier") == q, F.col("put_id"))).alias(c) for q, c in PROFILE_QUALIFIERS]
    instants = cells.groupBy("row_key", "put_ts").agg(*written).withColumn("_hour", F.floor(epoch_micros("put_ts") / HOUR_MICROS))

    def latest(c: str, window) -> Column:
        return F.last(c, ignorenulls=True).over(window)

    earlier_hours = Window.partitionBy("row_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("row_key", "_hour").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("put_ts"))).alias(c) for c in CELLS])
    hours = hours.select("row_key", "_hour", (F.count(F.lit(1)).over(earlier_hours) == 0).alias("_first"),
                         F.struct(*[latest(c, earlier_hours).alias(c) for c in CELLS]).alias("_carried"))
    hour = Window.partitionBy("row_key", "_hour").orderBy("put_ts")
    so_far = hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*[F.coalesce(latest(c, so_far), F.col(f"_carried.{c}")).alias(c) for c in CELLS])
    states = instants.join(hours, ["row_key", "_hour"]).select("row_key", "_hour", "put_ts", "_first", "_carried", state.alias("_state"))
    before = F.lag("_state").over(hour)
    opening = F.col("_first") & (F.row_number().over(hour) == 1)
    changes = states.withColumn("_new", opening | ~F.col("_state").eqNullSafe(F.coalesce(before, F.col("_carried")))).filter("_new")

    next_hour = Window.partitionBy("row_key").orderBy("_hour")
    starts = changes.groupBy("row_key", "_hour").agg(F.min("put_ts").alias("_start"))
    starts = starts.select("row_key", "_hour", F.lead("_start").over(next_hour).alias("_next"))
    return changes.join(starts, ["row_key", "_hour"]).select(
        "row_key", F.col("put_ts").alias("valid_from"), F.coalesce(F.lead("put_ts").over(hour), F.col("_next")).alias("valid_to"),
        *[F.col(f"_state.{c}.value").alias(c) for c in CELLS])


def profiles_at(history: DataFrame, moment: Column) -> DataFrame:
    """The store as it stood at ``moment``: one row per key written by then."""
    open_then = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.filter(open_then).select("row_key", *CELLS)
