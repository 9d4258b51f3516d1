"""Data sources and sinks: stored tables, remote databases and scratch storage."""
