"""Numeric parsing of untrusted text, and exact arithmetic on monetary amounts.

Amounts are summed as decimals, so totals never depend on how rows are partitioned.
Nothing here depends on the session's ANSI setting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Validate text before casting, because Spark's casts also accept non-ASCII digits and control characters.
_INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?+[0-9]*+\.?+[0-9]*+\s*+\z"
_SCIENTIFIC_PATTERN = r"\A\s*+[+-]?+[0-9]*+\.?+[0-9]*+[eE][+-]?+[0-9]++\s*+\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer with optional sign and padding. Returns null for anything else, including ``3.0``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents. Returns null on invalid input or overflow."""
    amount = text.try_cast(AMOUNT_TYPE)
    # An exponent such as 1e-999999999 would make the decimal cast expand a billion digits.
    magnitude = F.abs(text.try_cast("double"))
    scientific_amount = when(magnitude < 1e-3, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, amount
    )
    return when(text.rlike(_DECIMAL_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_amount
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 for an empty or all-null group."""
    return coalesce(F.sum(values), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def growth_rate(current: Column, prior: Column) -> Column:
    """Compute the relative change, returning null unless the prior value is positive."""
    return safe_divide(current - prior, prior)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide an amount by a positive integer, rounding half away from zero to cents.

    Decimal division rounds to six places first, so a value just under half a cent could round up.
    Rounding based on the remainder avoids this double rounding.
    """
    cents = (F.abs(amount) * 100).cast("decimal(38,0)")
    remainder = cents % divisor
    rounded = (cents - remainder) / divisor + (remainder * 2 >= divisor).cast("int")
    return (when(amount < 0, -rounded).otherwise(rounded) / 100).cast(MONEY_TOTAL_TYPE)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this as the last step before returning a job's result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
