"""Safe division and weighted aggregates for pre-averaged amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def div0(numerator: Column, divisor: Column) -> Column:
    """Divide, returning 0 for a zero divisor and null if either operand is null."""
    return when(numerator.isNotNull() & (divisor == 0), 0.0).otherwise(
        try_divide(numerator, divisor)
    )


def weighted_total(value: str, weight: str) -> Column:
    """Sum value times weight to recover the total from per-unit averages. Null values are skipped."""
    return F.sum(col(weight) * col(value))


def total_per_weight(value: str, weight: str) -> Column:
    """Divide the weighted total by the sum of all weights. Null values still add their weight, lowering the result."""
    return div0(weighted_total(value, weight), F.sum(weight))


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = when(
        col(value).isNotNull() & (col(weight) > 0), col(weight).cast("double")
    )
    return try_divide(F.sum(valid_weight * col(value)), F.sum(valid_weight))
