"""Streaming jobs that incrementally update a stored result, exactly once across restarts.

Rows can arrive more than a year late and duplicates can arrive at any time, so these jobs set no
watermark: late data is never dropped, and seen IDs are kept in RocksDB. Redelivered rows are
deduplicated unless a job documents otherwise.
"""
