"""Helpers for merging overlapping match spans and removing them from text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per ``text_id`` into sorted ``spans`` (``start``, exclusive ``end``)."""
    window = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(window))
        .groupBy("text_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def whole_span(length: Column) -> Column:
    return F.array(F.struct(F.lit(0).alias("start"), length.alias("end")))


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(start, size)`` for each gap in ``0..length`` not covered by the sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, lambda start, end: func(start, end - start))
