"""Cutting a table into stretches of ascending ids without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def place_of(id_col: str) -> Column:
    """An id as a place in the order; null ids come first."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))


def stretch(df: DataFrame, place: str, parts: int) -> Column:
    """The number of the stretch, 0 to ``parts`` - 1, that a row's place lies in.

    Stretches ascend with the place and hold about as many rows each.  Only
    their ``parts`` - 1 borders pass through the driver.
    """
    borders = df.approxQuantile(place, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    if not borders:
        return F.lit(0)
    table = F.array(*[F.lit(int(b)) for b in borders])
    steps = F.array(*[F.lit(1 << i) for i in range(len(borders).bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < F.col(place), at + step).otherwise(at))
