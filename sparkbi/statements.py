"""Reference DuckDB SQL queries that the tests compare with each job's output.

A job's query is stored in ``<job name>.sql`` next to its module. It reads the input tables by name, along with
the parsed versions defined in ``sources/parsed_inputs.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as a self-contained query, or None if it has no exact expected result."""
    path = files(job.__module__) / f"{job.__name__}.sql"
    if not path.is_file():
        return None
    inputs_sql = (files("sparkbi.sources") / "parsed_inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{inputs_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
