"""vitrine: an e-commerce data lake built on Spark DataFrames.

The package lands raw feeds (SQL dumps, web access logs, social post files,
ad-click messages, shop database extracts) as typed tables, cleans and
enriches them through bronze, silver and gold zones, serves the listing and
metric views a shop's reporting API needs, and runs data-quality and
governance jobs over the same tables.  Every job is a composition of Spark
DataFrame operators, so Catalyst plans it and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
