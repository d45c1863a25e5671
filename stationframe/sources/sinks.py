"""Writers for results: ';'-separated text and partitioned Parquet tables.

Every writer fails when its path exists unless told to overwrite, so a rerun
never mixes old and new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "array":
            c = F.concat_ws(",", c)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_parts(df: DataFrame, path: str) -> None:
    """One ';'-separated text file per partition; fails if ``path`` exists."""
    _as_text(df).write.mode("errorifexists").option("sep", ";").option("quote", "\u0000").csv(path)


def write_single_file(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """The whole result as one ';'-separated file, in ``order_by`` order.

    Only a small result belongs here: the rows are gathered into one partition
    and sorted there, after any shuffle, so the file keeps the order.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    _as_text(out).write.mode("errorifexists").option("sep", ";").option("quote", "\u0000").csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, overwrite: bool = False) -> None:
    """A Parquet table, optionally partitioned; rerun with ``overwrite`` replaces it whole."""
    w = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
