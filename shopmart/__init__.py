"""shopmart: revenue reporting for an online shop, written as Spark DataFrame jobs.

The library lands raw order, order-line, customer and product extracts, types them,
joins them into an order-line fact, builds revenue marts and headline figures, and gates
each stage with table-level data-quality checks and row-count reconciliation.

Layout:

- ``shopmart.functions``: column expressions (trimming, strict parsing, names).
- ``shopmart.sources``: readers and writers (Parquet, CSV, JDBC) and the warehouse.
- ``shopmart.operators``: DataFrame -> DataFrame transforms (landing, typing, fact,
  marts, reports, quality checks, analytics, generation).
- ``shopmart.plans``: runnable jobs that read source tables from a folder and return
  a DataFrame, one per published query.
- ``shopmart.streaming``: Structured Streaming versions of landing and daily totals.
"""

__version__ = "0.1.0"
