"""Uniqueness check for dimension keys, since duplicates would fan out sales rows in a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicate values."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeyError`, with an example value, if ``key`` has duplicates."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} comes {duplicate['count']} times"
        )
