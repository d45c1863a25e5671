"""The analyses, reports and forecasts, as DataFrame functions.

Each module holds functions from input DataFrames to a result DataFrame, with
parameters defaulting to the usual values, and, where one exists, the SQL that
states the same result over the stored tables (used by the tests).
"""
