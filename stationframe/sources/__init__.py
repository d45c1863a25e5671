"""Readers for the stored tables and for delimited text files."""

from stationframe.sources.tables import TABLES, read_table, load_tables
