"""Load the DuckDB SQL files that are stored alongside the jobs and define their expected results."""

import re
import sys
from collections.abc import Callable
from pathlib import Path

# An include such as `{{logs/log_records}}` expands to that file's SQL as a subquery.
INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job with default options, or None if its result cannot be expressed in SQL."""
    path = Path(sys.modules[job.__module__].__file__).with_name(f"{job.__name__}.sql")
    return _load_sql(path) if path.exists() else None


def _load_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_load_sql(Path(__file__).parent / f'{match[1]}.sql')})", sql
    )
