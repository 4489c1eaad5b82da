"""Data quality audits of the feed: sender errors and issues that cleaning doesn't catch."""
