"""Reference implementations of the jobs in DuckDB SQL, used as a readable specification and as a test oracle.

``<job>.sql`` is in the ``sql`` directory next to the job's module and references the input tables by name.
Each ``$name`` placeholder expands to the subquery in ``timesheets/sql/<name>.sql``.
"""

from importlib.resources import files
from string import Template

_JOB_PACKAGES = ("tallyproof.plans", "tallyproof.streaming")
_SUBQUERY_PACKAGE = "tallyproof.timesheets"


def load_job_sql() -> dict[str, str]:
    """Return self-contained SQL statements keyed by job name, for the jobs that can be expressed in SQL."""
    subqueries = _read_statements(_SUBQUERY_PACKAGE)

    def expand_subqueries(statement: str) -> str:
        template = Template(statement)
        return template.substitute(
            {
                name: f"(\n{expand_subqueries(subqueries[name])})"
                for name in template.get_identifiers()
            }
        )

    return {
        name: expand_subqueries(sql)
        for package in _JOB_PACKAGES
        for name, sql in _read_statements(package).items()
    }


def _read_statements(package: str) -> dict[str, str]:
    entries = sorted((files(package) / "sql").iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }
