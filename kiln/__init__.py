"""kiln: table jobs for a small retail shop, its bank ledger, a book club and
three modelling data sets, written as plain PySpark DataFrame plans.

Layout:

* ``kiln.sources``   - readers and writers: Parquet tables, CSV, JDBC, text files.
* ``kiln.operators`` - relational building blocks: filters, joins, aggregates,
  ordering, set operations, cleaning, set-based table maintenance, ledger replay.
* ``kiln.functions`` - column expressions: strings, arrays, numbers, dates.
* ``kiln.ml``        - feature preparation, splits, model fitting, evaluation and
  run logging on ``pyspark.ml``.
* ``kiln.plans``     - named queries and jobs over the shop tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``kiln.streaming`` - incremental per-shopper totals over arriving purchase files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
