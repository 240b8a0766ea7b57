"""Reference implementations of the plans in plain DuckDB SQL over the site's tables.

The queries favour clarity over performance, and the tests compare plan output against them. A file
in ``sql/`` may use the views in ``sql/shared/terms.sql``, and a ``{{name}}`` placeholder expands
to the contents of ``sql/shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL reference implementation."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_plan_sql(name: str) -> str:
    """Return a self-contained SQL statement that produces the plan's expected rows."""
    return render_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def render_sql(query: str) -> str:
    """Return the query with the shared views and fragments inlined."""
    return _expand_fragments(
        "WITH\n{{terms}}\nSELECT * FROM (\n" + query.strip() + "\n)"
    )


def _expand_fragments(template: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_fragments(
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, template)
