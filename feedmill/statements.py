"""Reference queries in plain DuckDB SQL, used to verify job output.

A job's reference query is `sql/<job>.sql` in the job's package. It may use the macros and views in
`plans/sql/shared_terms.sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SHARED_TERMS_SQL = (files("feedmill.plans") / "sql" / "shared_terms.sql").read_text(
    "utf-8"
)
_MACROS = re.findall(
    r"^CREATE MACRO (\w+)\((.*?)\) AS\s+(.*?);$", _SHARED_TERMS_SQL, re.M | re.S
)
_VIEWS = re.findall(r"^CREATE VIEW (\w+) AS\s+(.*?);$", _SHARED_TERMS_SQL, re.M | re.S)


def render_job_sql(job: Callable) -> str | None:
    """Return the job's reference query with shared macros and views inlined, or None if absent."""
    path = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    if not path.is_file():
        return None
    sql = path.read_text("utf-8")
    for view, body in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", sql):
            sql = f"WITH {view} AS (\n{body})\nSELECT * FROM (\n{sql})"
    for macro, parameters, body in reversed(_MACROS):
        param_names = parameters.split(", ")
        args_pattern = ", ".join(rf"(?P<{name}>[^(),]+)" for name in param_names)
        replacement = re.sub(
            rf"\b({'|'.join(param_names)})\b", r"\\g<\1>", body.replace("\\", r"\\")
        )
        sql = re.sub(rf"\b{macro}\({args_pattern}\)", f"({replacement})", sql)
    return sql
