"""As-of and time-range joins, implemented by unioning both tables into a single timeline.

Joining on the key and then filtering by time would produce a Cartesian product per key. A timeline needs
only one sort, and :mod:`fleetloom.operators.ordered` distributes a hot key's timeline across tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import lookup
from fleetloom.operators.ordered import OrderedGroups, following, previous, sum_before


def last_event_before(
    df: DataFrame, events: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Add ``last_event_at``, the latest event time for each row's key at or before its ``ts_col``.

    This is the matching step of an as-of join. ``events`` must contain the keys and ``ts_col``. Nulls never match.
    """
    tagged_events = events.select(*keys, ts_col, F.lit(False).alias("_asks"))
    timeline = tagged_events.unionByName(
        df.select(*keys, ts_col, F.lit(True).alias("_asks"))
    ).dropna()
    matches = (
        OrderedGroups.of(timeline, keys, [ts_col, "_asks"])
        .scan(
            timeline.distinct(),
            last_event_at=previous(F.when(~F.col("_asks"), F.col(ts_col))),
        )
        .filter("_asks")
    )
    return lookup(df, matches.drop("_asks"), [*keys, ts_col])


def events_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    duration: timedelta,
) -> DataFrame:
    """Add the event count (``events``) and ``first_event_at`` for each row's key and time window.

    The window runs from ``ts_col`` to ``ts_col + duration``, inclusive. The ``events`` DataFrame must contain
    the keys, ``ts_col`` and an ``events`` column with the event count at that timestamp.
    """
    start_step, event_step, end_step = 0, 1, 2
    window_end = F.timestamp_micros(
        F.unix_micros(ts_col) + duration // timedelta(microseconds=1)
    )
    bounds = F.array(
        F.struct(F.col(ts_col).alias("_time"), F.lit(start_step).alias("_step")),
        F.struct(window_end.alias("_time"), F.lit(end_step).alias("_step")),
    )
    probes = df.select(*keys, ts_col).dropna()
    valid_events = events.dropna(subset=[*keys, ts_col])
    bounds_df = probes.distinct().select("*", F.inline(bounds))
    event_counts = valid_events.groupBy(*keys, F.col(ts_col).alias("_time")).agg(
        F.sum("events").alias("_events"), F.lit(event_step).alias("_step")
    )
    # Measure skew on the unaggregated rows; using the timeline would recompute both aggregations each time.
    skew_df = probes.select(*keys, F.explode(bounds["_time"]).alias("_time")).union(
        valid_events.select(*keys, ts_col)
    )
    groups = OrderedGroups.of(skew_df, keys, ["_time", "_step"])
    timeline = bounds_df.unionByName(event_counts, allowMissingColumns=True)
    step = F.col("_step")
    running_count = F.col("_seen")
    next_event_at = F.col("_upcoming")
    window_stats = (
        groups.scan(
            timeline,
            _seen=sum_before("_events"),
            _upcoming=following(F.when(step == event_step, F.col("_time"))),
        )
        .filter(step != event_step)
        .groupBy(*keys, ts_col)
        .agg(
            F.sum(
                F.when(step == end_step, running_count).otherwise(-running_count)
            ).alias("events"),
            F.min(F.when(next_event_at <= window_end, next_event_at)).alias(
                "first_event_at"
            ),
        )
    )
    return lookup(
        df, window_stats, [*keys, ts_col], hot_keys=None if groups.hot else ()
    ).fillna({"events": 0})
