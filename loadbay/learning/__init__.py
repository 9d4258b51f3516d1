"""Models fitted on the run log, the error log and the system metrics."""
