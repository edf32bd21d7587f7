"""fareway: trip-record analytics on Spark.

Composable DataFrame operators for taxi meter records: typed CSV and raw-feed
reading, profiling, rule-based cleaning with a full removal account, the
report questions (rush-hour hotspots, vendor averages, distance by tariff,
longest trips per day, per-driver moving distance), sketches, feature
building, model comparison, and Structured Streaming jobs over arriving
trip files.

Every operator takes and returns a lazy DataFrame; only sinks, model fits
and jobs run actions.
"""

__version__ = "0.1.0"
