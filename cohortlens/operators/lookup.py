"""Small fitted tables that large ones are joined with."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Fitted tables up to this many rows are broadcast; values up to this many are looked up in a map.
BROADCAST_ROWS, MAP_VALUES = 100_000, 1000


def fitted_table(table: DataFrame) -> DataFrame:
    """The table, worked out once and measured: joins broadcast it if it is small, and shuffle both sides otherwise."""
    checkpoint_root(table.sparkSession)
    fitted = table.checkpoint()
    return F.broadcast(fitted) if fitted.count() <= BROADCAST_ROWS else fitted


def value_map(values: dict[str, float | None]) -> Column:
    """A constant map from text to number."""
    return F.from_json(F.lit(json.dumps(values)), "map<string,double>")
