"""Job definitions. Each job reads named tables, composes operators and returns a DataFrame.

Every job has the signature `job(spark, data_dir, out_dir=None, **options)`. It reads the landed
tables in `data_dir`, overlaid with earlier job output in `out_dir`, and writes only to `out_dir`.
If `out_dir` is omitted, output goes to a new directory under `spark.checkpoint.dir`.

Each job module has a companion `_sql` module with equivalent DuckDB queries used by the tests.
"""
