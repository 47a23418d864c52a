"""spokes: a bike-share trip warehouse built on Spark DataFrames.

The package loads monthly trip deliveries and station-information feed
documents, stages and de-duplicates them, resolves historical trip station
codes against the live feed by name, builds a star schema (date and station
dimensions, a trip fact) with three marts, checks data quality and exports
ranked reports.  Every job is a plain ``DataFrame -> DataFrame`` composition
so Catalyst can prune, push down and plan the shuffles.

Layout
------
``functions``  column expressions (lenient casts, trimming, keys, time, geo)
``sources``    readers for landed tables, ZIP deliveries and feed documents
``operators``  reusable relational building blocks (dedup, latest value,
               top-k, checks, connected components, nearest neighbour)
``plans``      the warehouse models, marts, reports and analyses
``sinks``      stored tables, run publishing and CSV export
``streaming``  Structured Streaming variants of the trip jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
