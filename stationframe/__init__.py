"""Spark analytics for weather-station time series.

Temperature and precipitation readings, a station registry and region lists are
turned into climate summaries, data-quality reports, streaming tables and kernel
regression forecasts. Every job is a DataFrame function built from Spark's own
expressions, so Catalyst plans it and it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
