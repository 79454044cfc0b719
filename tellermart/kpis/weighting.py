"""Weighting modes for summaries that combine a customer's child tables."""

from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F


class Weighting(Enum):
    """How records are weighted in a summary that combines two of a customer's child tables.

    ``PAIRED`` reproduces the three-way join fan-out in the bank's legacy reports: each record is
    counted once per row its customer has in the other table. Per-customer totals are multiplied
    instead of materializing the pairs. ``ONCE`` counts every record once.
    """

    PAIRED = auto()
    ONCE = auto()

    def repeats(self, other_count_col: str) -> Column:
        """Return a record's weight, given its customer's row count (or null) in the other table."""
        weight = (
            F.coalesce(other_count_col, F.lit(1))
            if self is Weighting.PAIRED
            else F.lit(1)
        )
        return weight.cast("decimal(18,0)")
