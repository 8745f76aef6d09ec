"""Composite jobs: table sinks, the hourly refresh and the (spark, data_dir) job entry points."""
