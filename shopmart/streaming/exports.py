"""Export files read as streams.

An export folder receives files over time (one or more per landing day). Each row
carries its export file and landing time. The stream reads new files as they appear,
oldest first, with a schema fixed up front (file streams do not infer one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_EXPORT_SCHEMA = (
    "order_id bigint, customer_id bigint, store_id int, order_date string, status string, "
    "total_amount string, source_file string, landed_at timestamp_ntz"
)
LINE_EXPORT_SCHEMA = (
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price string, "
    "source_file string, landed_at timestamp_ntz"
)
SCHEMAS = {"orders": ORDER_EXPORT_SCHEMA, "order_items": LINE_EXPORT_SCHEMA}


def export_stream(
    spark: SparkSession,
    folder: str,
    kind: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the export files of ``kind`` landing in ``folder``."""
    reader = spark.readStream.format(fmt).schema(SCHEMAS[kind]).option("latestFirst", "false")
    if fmt == "csv":
        # Same conventions as the batch reader: header names checked against the schema,
        # no trimming, and only an unquoted empty field read as NULL.
        reader = (
            reader.option("header", "true")
            .option("escape", '"')
            .option("enforceSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("nullValue", None)
        )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
