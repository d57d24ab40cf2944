"""Structured Streaming jobs that incrementally update tables as files are added to the raw feeds.

Every job takes ``(spark, source)``, processes the data that arrived since its last run in the same ``namespace``, and
returns the stored table.

Rows arrive up to a month late and device clocks can run far ahead, so no job uses a watermark: it would drop rows.
Small state, such as a total per campaign, lives in Spark's state store. State that grows with traffic is kept in the
target table, to which each micro-batch adds a delta proportional to the batch size.
"""
