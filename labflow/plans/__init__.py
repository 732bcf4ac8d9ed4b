"""Ready-to-run jobs: each reads the lab tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; parameters default to the moment
the tracking tables describe. Some modules also hold DuckDB SQL that states the same
result independently, used by the test-suite as a cross-check.
"""
