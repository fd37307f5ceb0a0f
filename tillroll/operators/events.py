"""Per-entity event selection and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_events(events: DataFrame, anchors: DataFrame, key: str, ts: str, anchor: str, value: str,
                   tie: str) -> DataFrame:
    """Per anchored key, ``value`` of the first event at or after the anchor and of the last before it.

    Ties on the timestamp go to the smaller ``tie``.  Both picks come from one
    aggregate with conditional ``min_by`` / ``max_by``, so a key's events are
    combined map-side instead of being sorted by a window.
    Output: key, anchor, first_after, last_before (NULL when there is none).
    """
    rows = events.join(anchors.select(key, anchor), key)
    after = F.col(ts) >= F.col(anchor)
    first = F.min_by(F.when(after, F.col(value)), F.when(after, F.struct(F.col(ts), F.col(tie))))
    last = F.max_by(F.when(~after, F.col(value)), F.when(~after, F.struct(F.col(ts), -F.col(tie))))
    return rows.groupBy(key, anchor).agg(first.alias("first_after"), last.alias("last_before"))


def score(df: DataFrame, by: Sequence[str], amount: Column, rules: Sequence[tuple[Column, int]],
          default: int, out: str = "points") -> DataFrame:
    """Sum of ``amount`` times the multiplier of the first matching rule (else ``default``)."""
    mult = F.lit(default)
    for cond, m in reversed(list(rules)):
        mult = F.when(cond, F.lit(m)).otherwise(mult)
    return df.groupBy(*by).agg(F.sum(mult * amount).cast("bigint").alias(out))


def interval_at(df: DataFrame, at: str, intervals: DataFrame, cols: Sequence[str], start: str, end: str,
                tie: str) -> DataFrame:
    """Add ``cols`` of the interval that contains the moment ``at``, both ends included.

    Of several intervals the latest to start counts, then the smallest ``tie`` (a number);
    without one the columns are NULL.  ``intervals`` is a small, fixed table such as a
    calendar: it becomes one list that every row looks through, so no row is joined or moved.
    """
    held = intervals.agg(F.collect_list(F.struct(
        F.col(start).alias("start"), (-F.col(tie)).alias("order"), F.col(end).alias("end"),
        F.struct(*cols).alias("cols")))).scalar()
    best = F.array_max(F.filter("__held", lambda i: F.col(at).between(i["start"], i["end"])))
    return df.withColumn("__held", held).withColumn("__best", best).select(
        *df.columns, *[F.col("__best")["cols"][c].alias(c) for c in cols])
