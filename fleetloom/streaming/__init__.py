"""Streaming jobs for the change feed and the settings feed.

Records can arrive days or weeks late and must not be dropped, so no job sets a watermark. Each job maintains a
table incrementally, writes only what a micro-batch changed, and can be stopped and resumed from its checkpoint.
Every job returns its active query. If ``every`` is set, the query triggers at that interval; otherwise it
processes all available data and stops.
"""
