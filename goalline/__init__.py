"""Tournament analytics on Spark.

Loads one JSON document per tournament edition from a landing table, keeps the
current valid document of every edition in a raw layer, flattens documents into
typed match and goal tables, and builds the marts (standings, scorers, scoring
trends, knockout upsets, team records), data-quality rules, report queries and
exports as DataFrame jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
