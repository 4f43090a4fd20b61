"""Weekly retail sales reporting on Spark: the consumption report and its supporting jobs."""

from tillbook.operators.star import Star

__all__ = ["Star"]
