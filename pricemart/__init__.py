"""pricemart: property-sale price statistics on Spark.

Raw yearly sale files flow through typed (silver), monthly aggregated (gold) and
serving tables, and from there into yearly roll-ups, trends, rankings and audits.
Every step is a DataFrame function; storage is partitioned Parquet.
"""

__version__ = "0.1.0"
