"""Equi-joins of a large, possibly skewed table to a keyed table.

Two strategies, chosen by measured size:

- The keyed side (or a table known to hold at least as many rows) is counted first.
  If it has at most ``broadcast_rows`` rows the keyed side is broadcast: a proven
  bound, checked before the hint is given.
- Otherwise both sides are shuffled on the key. A key may carry a large share of the
  big side (one product or one reseller account can hold a third of all lines). A key
  is hot when it holds more rows than a shuffle partition would on average, so there
  are never more hot keys than partitions. A hot key's rows on the big side are spread
  over as many salts as it fills partitions, chosen by a hash of the row, and the keyed
  side's rows for that key are copied once per salt. Every big-side row still meets each
  matching keyed row exactly once, so results do not change. Adaptive execution's own
  skew handling remains as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000

_SALT, _SALTS = "__salt", "__salts"


def hot_keys(big: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys with more than their share of ``big``'s rows: (key, number of salts).

    At most ``partitions`` rows. NULL keys match nothing and are left out.
    """
    rows = big.where(F.col(key).isNotNull()).select(key)
    share = max(1, -(-rows.count() // partitions))
    counted = rows.groupBy(key).count().where(F.col("count") > share)
    return counted.select(key, F.ceil(F.col("count") / share).cast("int").alias(_SALTS))


def salted_join(
    big: DataFrame, keyed: DataFrame, key: str, hot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with the rows of hot keys spread over their number of salts.

    ``hot`` comes from :func:`hot_keys`, which bounds its size, so it is broadcast.
    """
    salts = F.coalesce(_SALTS, F.lit(1))
    # Rows without a key match nothing, so they may go to any partition.
    spread = F.lit(int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = F.when(F.col(key).isNull(), spread).otherwise(salts)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (
        big.join(F.broadcast(hot), key, "left")
        .withColumn(_SALT, F.pmod(row_hash, spread).cast("int"))
        .drop(_SALTS)
    )
    keyed_salted = (
        keyed.join(F.broadcast(hot), key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop(_SALTS)
    )
    return big_salted.join(keyed_salted, [key, _SALT], how).drop(_SALT)


def join_keyed(
    big: DataFrame,
    keyed: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    partitions: int | None = None,
    hot_source: DataFrame | None = None,
    bound_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``keyed`` on ``key``; broadcast when proven small, else salt hot keys.

    ``hot_source`` is a cheaper table carrying the same key in proportion to ``big`` (for
    example the raw export ``big`` was typed from); hot keys are counted there instead of
    recomputing ``big``. ``partitions`` defaults to the session's shuffle partitions. ``bound_source`` is a table with at least as many rows as
    ``keyed`` (such as the raw table ``keyed`` was filtered and de-duplicated from);
    counting it proves the bound with a plain scan instead of recomputing ``keyed``.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a keyed join: {how}")
    sizer = bound_source if bound_source is not None else keyed
    if sizer.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return big.join(F.broadcast(keyed), key, how)
    if how in ("left_semi", "left_anti"):
        # Semi and anti joins emit big-side rows only; salting the keyed side would not
        # change their result, and adaptive skew splitting applies to them directly.
        return big.join(keyed, key, how)
    partitions = partitions or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(hot_source if hot_source is not None else big, key, partitions)
    return salted_join(big, keyed, key, hot, how)
