"""DuckDB reference SQL for the named queries with their default parameters.

Each package has one file per query in its ``sql`` directory. The SQL favors clarity over
performance and shares no logic with the Spark code that is tested against it.
Within a file, ``${name}`` expands to another file's statement as a subquery.
"""

from importlib.resources import files
from string import Template

from tellermart.catalog import PACKAGES

# Common table expressions available to every SQL file.
_SHARED_SQL_FILES = (
    "mart_stages.sql",
    "extract_lines.sql",
    "statistics.sql",
    "account_reviews.sql",
)


def load_equivalent_sql() -> dict[str, str]:
    """Load the reference statement for each query expressible in SQL, keyed by query name.

    The statements read from views named after the input tables.
    """
    statements = {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for package in PACKAGES
        for entry in (files("tellermart") / package / "sql").iterdir()
    }
    subqueries = {name: f"(\n{statement})" for name, statement in statements.items()}
    return {
        name: with_shared_ctes(Template(statement).substitute(subqueries))
        for name, statement in sorted(statements.items())
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs for the deduplicated, cleaned and parsed tables to a statement."""
    ctes = ",\n".join(
        (files("tellermart") / "sql" / name).read_text("utf-8")
        for name in _SHARED_SQL_FILES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement}\n)"
