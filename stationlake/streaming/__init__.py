"""Structured Streaming jobs that incrementally update tables as files arrive.

Readings can arrive weeks late and must still be processed, so no job sets a watermark. Spark's
state store is used where state is bounded by stations or the calendar; other state is kept in
stored tables. Source directories must be append-only: a file rewritten by a merge would be
reprocessed as new data.
"""
