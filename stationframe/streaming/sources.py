"""Stored tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationframe.sources.tables import TABLES


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``folder`` (``name.parquet``, a folder of that
    name with parts of any name, or several of either whose names begin with it)
    as a stream with the table's declared schema. Parts may lie in partition folders."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # For a pattern of paths, Spark finds partition folders only below a named base.
    return reader.option("basePath", folder).parquet(f"{folder}/{name}*.parquet").select(*TABLES[name].names)
