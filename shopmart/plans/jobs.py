"""The reporting jobs: ingestion, transformation and the gated end-to-end run.

- :func:`ingest` lands the two exports and two database extracts into the warehouse's
  ``staging`` schema (replacing earlier versions) and reports stored row counts.
- :func:`transform` publishes the typed models and the fact as views, stores the three
  marts in ``analytics`` with one refresh time each, and reports each model's rows.
- :func:`gated_run` runs source checks, ingestion, landing checks, reconciliation,
  transformation, model tests and mart checks in that order, and stops at the first
  gate with a failing check. Tables written before the stop stay (marts are written
  before they are tested). The results of every gate that ran are stored in
  ``audit.gate_results`` and carried by the :class:`JobStopped` error.

Only check results and counts reach the Spark driver; every table moves between stages
through the warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import landing, reconcile, suites
from shopmart.operators.column_types import infer_types, with_types
from shopmart.operators.reports import preview
from shopmart.plans.checks import LANDED_RELATIONS, model_tables, suite_sql
from shopmart.plans.models import (
    LANDED_SQL,
    MARTS,
    MARTS_SQL,
    Typed,
    build_marts,
    fact_from_typed,
)
from shopmart.plans.views import MODEL_VIEWS, publish_models
from shopmart.sources.csv import read_csv_text
from shopmart.sources.jdbc import read_table
from shopmart.sources.tables import read_sources
from shopmart.sources.warehouse import ANALYTICS, LANDING, Warehouse

log = logging.getLogger(__name__)

LANDED_TABLES = ("orders", "order_items", "customers", "products")
TYPED_VIEWS = ("stg_orders", "stg_order_items", "stg_customers", "stg_products")
AUDIT = "audit"

GATE_SCHEMA = "step int, table_name string, check_name string, value double, outcome string"

STEP_NAMES = {
    1: "suite_sources",
    2: "job_ingest",
    3: "suite_staging",
    4: "reconcile_counts",
    5: "job_transform",
    6: "suite_models",
    7: "suite_analytics",
}


def _log_preview(table: str, rows: list) -> None:
    log.info("preview of %s: %s", table, [r.asDict() for r in rows])


Preview = Callable[[str, list], None]


# Sources ---------------------------------------------------------------------------


def read_exports(
    spark: SparkSession, orders_path: str, items_path: str, null_tokens: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """The two headed CSV exports, every column as text, names normalised.

    Each file is read by its own header, so column order and spelling may differ between
    files. ``null_tokens`` are texts that stand for a missing value.
    """
    return {
        name: landing.normalise_headers(read_csv_text(spark, path, null_tokens=null_tokens))
        for name, path in (("shop_orders", orders_path), ("order_items", items_path))
    }


def land_exports(warehouse: Warehouse, exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the landed orders and order lines by the content of the exports."""
    return {
        "orders": warehouse.save(landing.land_orders(exports["shop_orders"]), LANDING, "orders"),
        "order_items": warehouse.save(
            landing.land_order_items(exports["order_items"]), LANDING, "order_items"
        ),
    }


def land_inferred(warehouse: Warehouse, texts: dict[str, DataFrame]) -> DataFrame:
    """Land tables of texts with inferred types, exact repeats removed; report the types.

    The texts are stored first, so that their source is read once: types are then learned
    from all stored values, and the landed table is cast from them.
    """
    rows = []
    for name, table in texts.items():
        stored = warehouse.save(table, LANDING, f"{name}_text")
        types = infer_types(stored)
        warehouse.save(with_types(stored, types).dropDuplicates(), LANDING, name)
        rows += [(name, column, kind) for column, kind in types.items()]
    return warehouse.spark.createDataFrame(
        rows, "table_name string, column_name string, inferred_type string"
    )


def column_fill(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-NULL values and distinct values, compared as text."""

    def of(name: str, table: DataFrame) -> DataFrame:
        cells = F.array(
            *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
              for c in table.columns]
        )
        return (
            table.select(F.explode(cells).alias("cell"))
            .groupBy("cell.name", "cell.value")
            .count()
            .groupBy(F.lit(name).alias("table_name"), F.col("name").alias("column_name"))
            .agg(
                F.sum("count").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0))
                .alias("filled"),
                F.count("value").alias("distinct_values"),
            )
        )

    return reduce(DataFrame.unionByName, [of(name, table) for name, table in tables.items()])


def read_exports_and_database(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    jdbc_url: str,
    jdbc_properties: dict | None = None,
    partitions: int = 8,
) -> dict[str, DataFrame]:
    """The four raw sources: headed CSV exports read by column name, and the customers
    and products tables read over JDBC in parallel key ranges."""
    return {
        **read_exports(spark, orders_path, items_path),
        "customers": read_table(
            spark, jdbc_url, "customers", "customer_id", partitions, jdbc_properties
        ),
        "products": read_table(spark, jdbc_url, "products", "product_id", partitions, jdbc_properties),
    }


def raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw sources stored as Parquet tables under ``source_dir``."""
    return read_sources(spark, source_dir, ("shop_orders", "order_items", "customers", "products"))


# Jobs ------------------------------------------------------------------------------


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """``(label, row_count)`` for each table, counted from the tables themselves."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest(
    raw: dict[str, DataFrame], warehouse: Warehouse, show: Preview = _log_preview
) -> DataFrame:
    """Land the four sources, replacing earlier landings; return stored row counts."""
    landed = {
        "orders": landing.land_orders(raw["shop_orders"]),
        "order_items": landing.land_order_items(raw["order_items"]),
        "customers": landing.land_customers(raw["customers"]),
        "products": landing.land_products(raw["products"]),
    }
    stored = {name: warehouse.save(df, LANDING, name) for name, df in landed.items()}
    show("orders", preview(stored["orders"], 5, "order_id").collect())
    return row_counts(stored)


def landed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    warehouse.require(LANDING, LANDED_TABLES)
    return {n: warehouse.table(LANDING, n) for n in LANDED_TABLES}


def load_preview(warehouse: Warehouse, rows: int = 5, show: Preview = _log_preview) -> DataFrame:
    """Recount every landed table and show a few rows of each; asserts nothing."""
    tables = landed_tables(warehouse)
    for name, t in tables.items():
        show(name, t.limit(rows).collect())
    return row_counts(tables)


def transform(warehouse: Warehouse) -> DataFrame:
    """Publish typed views and the fact, store the three marts; return model row counts."""
    landed_tables(warehouse)
    views = publish_models(warehouse)
    typed = Typed(*[views[name] for name in TYPED_VIEWS])
    fact = fact_from_typed(typed).persist()
    try:
        marts = build_marts(warehouse, fact, MARTS)
        counts = {name: views[name].count() for name in TYPED_VIEWS}
        counts["orders_enriched"] = fact.count()
        counts.update({name: df.count() for name, df in marts.items()})
    finally:
        fact.unpersist()
    return warehouse.spark.createDataFrame(
        list(counts.items()), "model_name string, row_count bigint"
    )


def published_models(warehouse: Warehouse) -> DataFrame:
    """Rows found now under the name of each published view and stored mart, with its kind."""
    kinds = {name: ("view", "models") for name in MODEL_VIEWS}
    kinds |= {name: ("table", ANALYTICS) for name in MARTS}
    found = [
        (name, kind, warehouse.table(schema, name).count())
        for name, (kind, schema) in kinds.items()
    ]
    return warehouse.spark.createDataFrame(
        found, "model_name string, kind string, row_count bigint"
    )


class JobStopped(RuntimeError):
    """A gate of the gated run failed; ``results`` holds the rows of every gate that ran."""

    def __init__(self, step: int, results: DataFrame, failed: list):
        names = "; ".join(f"{r['table_name']}: {r['check_name']}" for r in failed)
        super().__init__(
            f"step {step} ({STEP_NAMES[step]}) failed {len(failed)} check(s): {names}"
        )
        self.step = step
        self.gate = STEP_NAMES[step]
        self.results = results
        self.failed = failed


def _reconcile_rows(results: DataFrame) -> DataFrame:
    return results.select(
        F.col("table_name"),
        F.lit("source_count = staging_count").alias("check_name"),
        (F.col("staging_count") - F.col("source_count")).cast("double").alias("value"),
        F.when(F.col("status") == "OK", F.lit("pass")).otherwise(F.lit("fail")).alias("outcome"),
    )


def gated_run(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Run the seven steps, stopping at the first failing gate; return all gate results."""
    spark = warehouse.spark
    collected: list[tuple] = []

    def results_table() -> DataFrame:
        df = spark.createDataFrame(collected, GATE_SCHEMA)
        return warehouse.save(df, AUDIT, "gate_results")

    def gate(step: int, results: DataFrame) -> None:
        rows = results.collect()
        collected.extend(
            (step, r["table_name"], r["check_name"], r["value"], r["outcome"]) for r in rows
        )
        failed = [r for r in rows if r["outcome"] != "pass"]
        if failed:
            raise JobStopped(step, results_table(), failed)

    gate(1, suites.evaluate(suites.SOURCES, {"customers": raw["customers"], "products": raw["products"]}))
    ingest(raw, warehouse)
    landed = landed_tables(warehouse)
    gate(3, suites.evaluate(suites.STAGING, landed))
    pairs = {n: (raw[n], landed[n]) for n in ("customers", "products")}
    gate(4, _reconcile_rows(reconcile.reconcile(pairs)))
    transform(warehouse)
    marts = {n: warehouse.table(ANALYTICS, n) for n in MARTS}
    gate(6, suites.evaluate(suites.MODELS, model_tables(landed, marts)))
    gate(7, suites.evaluate(suites.ANALYTICS, marts))
    return results_table()


# Runnable plans over a folder of raw tables -------------------------------------------


def job_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four sources into the warehouse; stored row count per landed table."""
    return ingest(raw_sources(spark, source_dir), Warehouse(spark))


def job_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources, then build views and marts; row count per model."""
    wh = Warehouse(spark)
    ingest(raw_sources(spark, source_dir), wh)
    return transform(wh)


def job_gated_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gated run; returns the results of every gate that ran, also when it stopped."""
    try:
        return gated_run(raw_sources(spark, source_dir), Warehouse(spark))
    except JobStopped as stop:
        log.error("gated run stopped: %s", stop)
        return stop.results


def job_load_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources, then recount each landed table and show five rows of each."""
    wh = Warehouse(spark)
    ingest(raw_sources(spark, source_dir), wh)
    return load_preview(wh)


# Reference SQL (DuckDB dialect) -------------------------------------------------

JOB_INGEST_SQL = f"""WITH {LANDED_SQL}
SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM land_orders) AS row_count
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM land_order_items)
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM land_customers)
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM land_products)"""

LOAD_PREVIEW_SQL = JOB_INGEST_SQL

JOB_TRANSFORM_SQL = f"""WITH {MARTS_SQL}
SELECT 'stg_orders' AS model_name, (SELECT COUNT(*) FROM stg_orders) AS row_count
UNION ALL SELECT 'stg_order_items', (SELECT COUNT(*) FROM stg_order_items)
UNION ALL SELECT 'stg_customers', (SELECT COUNT(*) FROM stg_customers)
UNION ALL SELECT 'stg_products', (SELECT COUNT(*) FROM stg_products)
UNION ALL SELECT 'orders_enriched', (SELECT COUNT(*) FROM orders_enriched)
UNION ALL SELECT 'mart_revenue_by_customer', (SELECT COUNT(*) FROM mart_revenue_by_customer)
UNION ALL SELECT 'mart_revenue_by_category', (SELECT COUNT(*) FROM mart_revenue_by_category)
UNION ALL SELECT 'mart_orders_summary', (SELECT COUNT(*) FROM mart_orders_summary)"""

_NO_FAIL = "NOT EXISTS (SELECT 1 FROM {0} WHERE outcome = 'fail')"

JOB_GATED_RUN_SQL = f"""WITH {MARTS_SQL},
s1 AS (SELECT 1 AS step, * FROM ({suite_sql(suites.SOURCES, {})})),
s3 AS (SELECT 3 AS step, * FROM ({suite_sql(suites.STAGING, LANDED_RELATIONS)})
       WHERE {_NO_FAIL.format('s1')}),
s4 AS (SELECT 4 AS step, table_name, 'source_count = staging_count' AS check_name,
              CAST(staging_count - source_count AS DOUBLE) AS value,
              CASE WHEN staging_count = source_count THEN 'pass' ELSE 'fail' END AS outcome
       FROM (SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS source_count,
                    (SELECT COUNT(*) FROM land_customers) AS staging_count
             UNION ALL
             SELECT 'products', (SELECT COUNT(*) FROM products),
                    (SELECT COUNT(*) FROM land_products))
       WHERE {_NO_FAIL.format('s1')} AND {_NO_FAIL.format('s3')}),
s6 AS (SELECT 6 AS step, * FROM ({suite_sql(suites.MODELS, LANDED_RELATIONS)})
       WHERE {_NO_FAIL.format('s1')} AND {_NO_FAIL.format('s3')} AND {_NO_FAIL.format('s4')}
         AND EXISTS (SELECT 1 FROM s4)),
s7 AS (SELECT 7 AS step, * FROM ({suite_sql(suites.ANALYTICS, {})})
       WHERE EXISTS (SELECT 1 FROM s6) AND {_NO_FAIL.format('s6')})
SELECT * FROM s1 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s4
UNION ALL SELECT * FROM s6 UNION ALL SELECT * FROM s7"""
