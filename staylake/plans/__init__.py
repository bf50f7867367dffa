"""End-to-end pipelines over an extract: a directory with one ``<name>.parquet`` per table.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Reports read the
extract directly. Plans for write jobs stage the extract's rows, unchanged, as the job's input files
and tables in an isolated workspace, run the job and return its stored output. This allows a job to
be tested on real data without touching production tables.

Where a plan's result can be expressed in SQL, a constant next to the plan holds the equivalent
DuckDB query.
"""
