"""End-to-end jobs and one ``(spark, data_dir)`` entry per published query.

Each entry reads the input tables from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns a DataFrame; entries that store data (jobs, streams, exports) run their writes first
and return what they stored. Where a query can be stated in plain SQL, its module also holds
that statement as a ``*_SQL`` constant over tables named after the inputs; the tests
run it on DuckDB and compare.
"""

# The run date the query entries stamp on marts, so their output is repeatable; the jobs
# themselves take the run date as a parameter and default to today, read once per run.
RUN_DATE = "2024-10-14"
