"""The library's operators, implemented as functions over DataFrames and stored tables."""
