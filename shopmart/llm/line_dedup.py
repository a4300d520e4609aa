"""Removal of boilerplate lines that many sites share.

A line found on many sites is a menu, a notice or a signature rather than content. How
many sites have it is estimated by a sketch per line, merged by aggregation; lines whose
estimate lies near the limit are counted exactly. Exact copies of a document count as one
text: a line must stand in as many different texts as sites, so documents copied as a
whole are left to near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir

MIN_SITES = 10
#: Sketches of 2^12 registers err by 1.6 % (one standard deviation); counts within four
#: of these of the limit are taken exactly.
SKETCH_BITS = 12
DOUBT = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def line_places(documents: DataFrame, site: str) -> DataFrame:
    """One row per line that is not blank: doc_id, and site, whole text and line as hashes."""
    filled = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    return documents.select(
        "doc_id",
        F.xxhash64(site).alias("site"),
        F.xxhash64("text").alias("whole"),
        F.explode(F.transform(filled, _line_hash)).alias("line"),
    )


def boilerplate(places: DataFrame, min_sites: int) -> DataFrame:
    """The boilerplate lines, each with the smallest doc_id that has it."""

    def estimate(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS)))

    fewer = F.least("sites", "texts")
    spread = (
        places.groupBy("line")
        .agg(
            estimate("site").alias("sites"),
            estimate("whole").alias("texts"),
            F.min("doc_id").alias("first_doc"),
        )
        .where(fewer >= min_sites * (1 - DOUBT))
        .checkpoint()
    )
    clear = fewer > min_sites * (1 + DOUBT)
    counted = (
        places.join(spread.where(~clear).select("line", "first_doc"), "line")
        .groupBy("line", "first_doc")
        .agg(F.count_distinct("site").alias("sites"), F.count_distinct("whole").alias("texts"))
        .where(fewer >= min_sites)
    )
    return (
        spread.where(clear).select("line", "first_doc").union(counted.select("line", "first_doc"))
    )


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    removed_column: str | None = None,
) -> DataFrame:
    """The documents with boilerplate lines taken out of their texts.

    documents needs doc_id, text and the column that names the site. A line is boilerplate
    when at least min_sites sites and as many different texts have it; it stays in the
    document with the smallest doc_id that has it. Lines are compared
    without spaces at their ends; blank lines always stay. All columns are kept, whatever
    their names; removed_column adds the number of lines removed under that name. NULL
    and empty texts stay as they are, a NULL site counts as one site, repeated rows are
    cleaned alike, and an empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    places = line_places(documents, site).checkpoint()
    lines = boilerplate(places, min_sites)
    dropped = (
        places.join(lines, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy(F.col("doc_id").alias("dropped_doc"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    rows = documents.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    lines_of = F.split(text, "\n")
    kept = F.filter(lines_of, lambda x: ~F.array_contains("dropped", _line_hash(x)))
    kept = F.when(F.col("dropped").isNull(), lines_of).otherwise(kept)
    cleaned = (
        rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("dropped_doc")), "left")
        .select("row", kept.alias("kept"))
        .select(
            F.col("row").withField("text", F.array_join("kept", "\n")).alias("row"),
            (F.size(lines_of) - F.size("kept")).alias("removed"),
        )
    )
    if removed_column is None:
        return cleaned.select("row.*")
    return cleaned.select("row.*", F.greatest("removed", F.lit(0)).alias(removed_column))
