"""The latest earlier value of another series, without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame | None, key: str, at: str, value: str, period: str | None = None) -> DataFrame:
    """``rows`` with ``value`` and ``<value>_at``: the latest row of ``history`` with the same key at the same moment or earlier.

    Both are null where there is none. Of several values at one moment the greatest counts. Rows without a key or a moment find nothing.
    Without ``history``, those of ``rows`` that have a ``value`` are the history and the others are returned.

    Both series are merged into one time line per key, along which a window carries the last value. The line is cut by
    calendar month, so a key with a large share of all rows is spread over many tasks; each month starts with the last value before it.
    ``period`` may name a column to cut by instead, which never decreases with time. Rows that are already
    partitioned by key and period are not moved again.
    """
    line = rows if history is None else rows.unionByName(history.where(F.col(value).isNotNull()).select(key, at, value), allowMissingColumns=True)
    line = line.withColumn("_period", F.date_trunc("month", F.col(at)) if period is None else F.col(period))
    is_seen = F.col(value).isNotNull()
    keyed = line.where(F.col(key).isNotNull() & (~is_seen | F.col(at).isNotNull()))

    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (keyed.groupBy(key, "_period").agg(F.max(F.when(is_seen, F.struct(F.col(at).alias("at"), F.col(value).alias("value")))).alias("_last"))
               .select(key, "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null"))
    # Values of one moment come in order, then the rows that look for one.
    so_far = Window.partitionBy(key, "_period").orderBy(at, F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    within = (keyed.withColumns({"_seen": F.last(value, ignorenulls=True).over(so_far),
                                 "_seen_at": F.last(F.when(is_seen, F.col(at)), ignorenulls=True).over(so_far)}).where(~is_seen))
    before = F.when(F.col(at).isNotNull(), F.col("_carried"))
    columns = [c for c in rows.columns if c != value]
    found = within.join(carried, [key, "_period"], "left").select(
        *columns, F.coalesce("_seen", before["value"]).alias(value), F.coalesce("_seen_at", before["at"]).alias(f"{value}_at"))
    keyless = line.where(F.col(key).isNull() & ~is_seen).select(*columns, value, F.lit(None).alias(f"{value}_at"))
    return found.unionByName(keyless)
