"""Streaming jobs that update warehouse tables as files arrive.

Late data is always accepted, so the streams set no watermark. Their state is kept in the
target tables, where it uses Parquet storage instead of executor memory.
"""
