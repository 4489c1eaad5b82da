"""Batch jobs that compose operators to read from and write to lake zones."""
