"""Registry of jobs by name, and the reference SQL that defines each job's result.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write files or
maintain tables also take ``output``; without it they use scratch space.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillbook import analysis, demand, plans, quality, streaming, upkeep

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, upkeep, quality, analysis, demand, streaming)
    for name in package.__all__
}


def get_sql_definition(job: Job) -> str | None:
    """Return a DuckDB statement that computes the job's result from views named after the input tables.

    The query is stored next to the job's module as ``<job name>.sql`` and may use the CTEs in ``terms.sql``.
    Jobs that estimate, sample or train a model have no SQL definition.
    """
    query = read_job_sql(job)
    return query and with_shared_ctes(query)


def read_job_sql(job: Job) -> str | None:
    """Read the job's SQL file without the shared CTEs, or return None if it does not exist."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs in ``terms.sql`` to a query."""
    shared_ctes = (files("tillbook") / "terms.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"
