"""Command line for a store of current readings.

    python -m stationframe.upkeep start STORE TABLES_FOLDER [--master URL]
    python -m stationframe.upkeep load STORE TABLES_FOLDER [--master URL]

``start`` takes over the current readings of both readings tables, once. ``load`` adds the landed files in
``reading_lines`` that the store has not loaded. Either can be run again after a stop.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stationframe.plans.landing_store import load_landed_files, start_store
from stationframe.session import RECOMMENDED_CONF
from stationframe.sources.tables import read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stationframe.upkeep", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("step", choices=["start", "load"])
    parser.add_argument("store")
    parser.add_argument("tables")
    parser.add_argument("--master", help="Spark master; the session's default when omitted")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"stationframe-{args.step}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.step == "start":
        start_store(spark, args.store, read_table(spark, args.tables, "temperature_readings"), read_table(spark, args.tables, "precipitation_readings"))
    else:
        loaded = load_landed_files(spark, args.store, read_table(spark, args.tables, "reading_lines"))
        print("loaded new files" if loaded else "no new files")


if __name__ == "__main__":
    main()
