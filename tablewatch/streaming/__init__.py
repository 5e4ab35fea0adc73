"""Structured Streaming jobs that keep stored tables up to date as files arrive.

Finance data can arrive days late and must not be dropped, so none of these jobs sets a watermark. Row-level
state is kept in stored tables that are read by day, rather than in Spark's state store.
"""
