"""The warehouse: landed tables, published views and stored marts.

Schemas follow the layers of the job:

- ``staging``: landed copies of the sources, untyped beyond parsing (``orders``,
  ``order_items``, ``customers``, ``products``).
- ``models``: typed models (``stg_*``) and the fact (``orders_enriched``), published as
  views that always show the current landed tables.
- ``analytics``: stored marts.

A stored table is replaced by writing the new content to a fresh version folder and
pointing the catalog entry at it in one step, so a stopped job leaves the old version or
the new one. Nothing is deleted, readers of the previous version are unaffected, and a
job may rebuild a table from the table itself. Only a table whose columns change is
dropped from the catalog and created anew.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import warehouse_root

LANDING = "staging"
ANALYTICS = "analytics"
QUARANTINE = "quarantine"


class MartsNotBuilt(RuntimeError):
    """Raised when a report is asked for before the marts it reads exist."""


class Warehouse:
    """Tables stored under one root folder and registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = ""):
        """``namespace`` prefixes every schema name (``<namespace>_analytics``), so that
        several warehouses, such as a test and a production one, share a session."""
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.namespace = namespace

    def schema(self, schema: str) -> str:
        """The catalog name of a schema of this warehouse."""
        return f"{self.namespace}_{schema}" if self.namespace else schema

    def _qualified(self, schema: str, name: str) -> str:
        return f"`{self.schema(schema)}`.`{name}`"

    def _ensure_schema(self, schema: str) -> None:
        db = self.schema(schema)
        if not self.spark.catalog.databaseExists(db):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def save(self, df: DataFrame, schema: str, name: str) -> DataFrame:
        """Store ``df`` as ``schema.name``, replacing any earlier version; return the stored table."""
        self._ensure_schema(schema)
        db = self.schema(schema)
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{db}.db/{name}/{version}"
        df.write.mode("errorifexists").parquet(path)
        return self.point(schema, name, path)

    def point(self, schema: str, name: str, path: str) -> DataFrame:
        """Make ``schema.name`` the table stored in the Parquet folder ``path``; return it."""
        self._ensure_schema(schema)
        db = self.schema(schema)
        if self.exists(schema, name):
            stored = self.spark.read.parquet(path).dtypes
            if self.table(schema, name).dtypes == stored:
                table = self._qualified(schema, name)
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{db}.{name}")
                return self.table(schema, name)
            self.spark.sql(f"DROP TABLE {self._qualified(schema, name)}")
        self.spark.catalog.createTable(f"{db}.{name}", path=path, source="parquet")
        return self.table(schema, name)

    def append(self, df: DataFrame, schema: str, name: str) -> DataFrame:
        """Add the rows of ``df`` to ``schema.name``, storing it first if it is missing."""
        if not self.exists(schema, name):
            return self.save(df, schema, name)
        columns = self.table(schema, name).columns
        df.select(*columns).write.insertInto(f"{self.schema(schema)}.{name}")
        return self.table(schema, name)

    def exists(self, schema: str, name: str) -> bool:
        db = self.schema(schema)
        return self.spark.catalog.databaseExists(db) and self.spark.catalog.tableExists(
            f"{db}.{name}"
        )

    def table(self, schema: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema(schema)}.{name}")

    def require(self, schema: str, names) -> None:
        """Stop with a message unless every named table of ``schema`` exists."""
        db = self.schema(schema)
        if not self.spark.catalog.databaseExists(db):
            raise MartsNotBuilt(f"schema '{db}' does not exist: build the marts first")
        missing = [n for n in names if not self.spark.catalog.tableExists(f"{db}.{n}")]
        if missing:
            raise MartsNotBuilt(f"missing in '{db}': {', '.join(missing)}: build the marts first")

    def publish_view(self, schema: str, name: str, query: str) -> DataFrame:
        """Store ``query`` as the view ``schema.name``, which any session can read by name."""
        self._ensure_schema(schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(schema, name)} AS {query}")
        return self.table(schema, name)
