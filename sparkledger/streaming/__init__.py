"""Structured Streaming jobs that keep published tables up to date.

A job processes all available files and stops, or keeps running with a trigger interval such as
`every="1 minute"`. It checkpoints to its output directory, so a restart resumes where it stopped.

The source logs put no bound on how late a row or its duplicate can arrive, so jobs never drop late
rows and retain IDs indefinitely for deduplication. That state is stored on disk in RocksDB,
partitioned by key. If duplicates have a known maximum delay, `remember="30 days"` expires older IDs.
"""
