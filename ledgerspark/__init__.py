"""ledgerspark: financial controlling on general-ledger data with PySpark.

The library turns a raw posting journal and its master data into a star-schema
mart (dimensions plus an allocated fact), and computes the profit-and-loss
cascade from revenue to EBIT with actual-versus-budget, year-to-date,
prior-year, break-even and product-margin analysis.  Budgets can be phased from
planning drivers, ledgers adjusted to margin targets, and every load is guarded
by data checks.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst pushes filters into the Parquet scans and the work
spreads over the cluster.

Sub-packages:

* ``sources``   -- declared table schemas, Parquet and CSV readers and writers.
* ``functions`` -- column helpers: blank-aware arithmetic, ratios, labels.
* ``operators`` -- ingest, dimensions, allocation, fact, analytics, planning,
  checks and report tables.
* ``plans``     -- batch jobs that compose operators and write tables: the
  full load, incremental refresh, budget build and ledger adjustment.
* ``streaming`` -- the journal as a Structured Streaming source.
"""

__version__ = "0.1.0"
