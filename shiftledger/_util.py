"""Small helpers shared by the modules of the package."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Hours are summed as exact decimals so that a sum does not depend on the
# order in which partitions are combined.
HOURS_DECIMAL = DecimalType(20, 6)


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """The hours value as an exact decimal."""
    return as_col(c).cast(HOURS_DECIMAL)


def exact_sum(c) -> Column:
    """Exact sum of hours, nulls skipped, returned as a double (null when all are null)."""
    return F.sum(exact(c)).cast("double")


def exact_sum_or_zero(c) -> Column:
    """Exact sum of hours with nulls skipped and 0 when nothing is summed."""
    return F.coalesce(F.sum(exact(c)), F.lit(0).cast(HOURS_DECIMAL)).cast("double")
