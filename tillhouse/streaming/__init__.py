"""Structured Streaming jobs that incrementally update stored tables from incoming files.

The shop's feeds contain duplicates and arbitrarily late rows, and no late row may be dropped, so no job uses a
watermark. Jobs that need only the latest row per key keep it in Spark's state store. The others need the superseded
row, or all rows for a key or period, and keep their state in tables. They filter that state to the micro-batch's keys
at scan time, without shuffling it. All jobs write only the rows that a micro-batch changes.
"""
