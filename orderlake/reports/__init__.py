"""Business reports over curated rows, either read from storage or returned by ``enrich``.

Labels are compared exactly, without normalization. Undated rows are included under a null year
and month, unless a report requires a date and documents that it excludes them.
"""
