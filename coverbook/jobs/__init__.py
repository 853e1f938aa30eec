"""Batch jobs that store their results: loads, exports, published reports and merges."""
