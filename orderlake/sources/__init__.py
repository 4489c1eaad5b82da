"""Data sources and sinks: feed tables, CSV files, zones and the catalog."""
