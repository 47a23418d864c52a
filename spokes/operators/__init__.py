"""Relational building blocks used by the warehouse plans.

Each operator takes DataFrames and column names and returns a DataFrame;
none collects data to the driver.
"""

from spokes.operators.measures import measure_columns, partial_measures, trip_measures
from spokes.operators.ranking import latest_by, share_of_group, top_k_per_group

__all__ = [
    "latest_by",
    "measure_columns",
    "partial_measures",
    "share_of_group",
    "top_k_per_group",
    "trip_measures",
]
