"""Structured Streaming jobs whose results are independent of arrival order, batching and restarts.

These jobs don't use watermarks because orders can be resent or corrected months later, and late
data must not be dropped. State is therefore stored on disk in RocksDB.
"""
