"""Predefined jobs over a directory of plant tables, each a function of ``(spark, data_dir)``.

A job configures one or more operators and applies them to the tables. It never writes to
``data_dir``: jobs that modify tables work on copies in scratch space. Each module has a companion
``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""

from datetime import datetime

# Extraction timestamp of the plant tables; all jobs use it as the current time.
NOW = datetime(2024, 1, 31, 15, 0)
