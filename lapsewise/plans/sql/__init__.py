"""DuckDB SQL reference implementations of each job, used for documentation and testing.

The queries use line-level window functions and global ranks, which the Spark jobs avoid for scalability.
In the templates, ``${name}`` expands to the query in ``name.sql`` as a subquery, and ``$quotient{a; b}``
expands to the exact quotient rounded to two decimal places, with ties rounded away from zero.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_QUOTIENT_PATTERN = re.compile(r"\$quotient\{([^;}]+);([^;}]+)\}")

# DuckDB divides decimals as doubles, so use integer division to truncate to three decimal places, then round.
_EXACT_QUOTIENT_TEMPLATE = (
    r"round(((((\1) * 10000)::HUGEINT * 1000) // nullif(((\2) * 10000)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2)"
    r"::DECIMAL(38, 2)"
)


def render_sql(name: str) -> str:
    """Render the SQL template ``name`` into a complete query that references the input tables by name."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql(match[1])})",
        _QUOTIENT_PATTERN.sub(_EXACT_QUOTIENT_TEMPLATE, template),
    )
