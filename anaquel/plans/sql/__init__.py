"""Reference DuckDB queries for the jobs on relational tables. Tests compare each job's output against its query.

Each file is named after its job and expects the source tables as views. A ``{{job}}`` placeholder expands to that
job's query as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def read_reference_sql(job: Callable) -> str:
    return _read(job.__name__)


def _read(name: str) -> str:
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{_read(match[1])})", template)
