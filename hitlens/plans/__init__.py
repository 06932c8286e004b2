"""Packaged jobs ``run_<name>(spark, data_dir)`` with default parameters, and DuckDB statements of their results."""
