"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes streaming DataFrames (see ``feeds.read_parquet_stream``) and a folder for its checkpoint and tables,
and returns the running query. Restarting with the same folder resumes from the checkpoint. No job sets a watermark,
so late data is never dropped and deduplication state never expires.
"""
