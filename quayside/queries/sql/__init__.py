"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file contains one SELECT and is named after its result. A `-- uses: a b c=d` comment declares the files it
reads as tables; `c=d` overrides dependency `c` with file `d` for the whole statement. `@name(...)` expands to
one of the snippets below.
"""

import re
from collections.abc import Mapping
from importlib import resources

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_DOUBLE_SQL = "try_cast(trim({0}, ' ') AS DOUBLE)"
_NUMBER_SQL = f"if(regexp_full_match({{0}}, {_NUMBER_PATTERN}) AND isfinite({_DOUBLE_SQL}), {_DOUBLE_SQL}, NULL)"
_DATE_SQL = (
    r"try_cast(regexp_extract({0}, '^ *(\d\d\d\d-\d\d-\d\d)([ T]|$)', 1) AS DATE)"
)

_SNIPPETS = {
    "code": "upper(trim({0}, ' '))",
    "number": _NUMBER_SQL,
    "whole": f"try_cast(trunc({_NUMBER_SQL}) AS INTEGER)",
    "date": f"if(year({_DATE_SQL}) > 0, {_DATE_SQL}, NULL)",
    "date_key": "CAST(strftime({0}, '%Y%m%d') AS INTEGER)",
    # Round the shortest decimal representation so floating-point error does not round ties such as 57/800 down.
    "ratio": "CAST(round(CAST(CAST({0} / nullif({1}, 0) AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE)",
    "rows": "(SELECT count(*) FROM {0})",
    "cost_totals": """
        sum(COLUMNS('_total_cost$|^estimated_savings$')),
        sum(estimated_savings) / nullif(sum(historical_total_cost), 0) AS savings_percentage""",
    "unassigned_demand": """
        count(*) AS unassigned_order_count, CAST(sum(unit_quant) AS BIGINT) AS unassigned_total_unit_quantity,
        sum(weight) AS unassigned_total_weight""",
}


def load_statement(name: str) -> str:
    """Load the SQL file `name` as a self-contained statement."""
    return assemble_statement(_source(name))


def assemble_statement(query: str, **definitions: str) -> str:
    """Prepend the dependencies of `query` as common table expressions (CTEs) and expand the snippets.

    `definitions` are additional named SELECTs it can depend on; they take precedence over files of the same name.
    """
    overrides = dict(
        name.split("=") for name in _parse_dependencies(query) if "=" in name
    )
    ctes: dict[str, str] = {}
    _resolve_dependencies(
        query,
        {name: _source(file) for name, file in overrides.items()} | definitions,
        ctes,
    )
    if ctes:
        definitions = ",\n".join(
            f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
        )
        query = f"WITH {definitions}\nSELECT * FROM (\n{query})"
    return re.sub(
        r"@(\w+)\(([\w, ]*)\)",
        lambda match: _SNIPPETS[match[1]].format(*match[2].split(", ")),
        query,
    )


def _resolve_dependencies(
    query: str, definitions: Mapping[str, str], ctes: dict[str, str]
) -> None:
    for name in _parse_dependencies(query):
        if "=" not in name and name not in ctes:
            cte_sql = definitions.get(name) or _source(name)
            _resolve_dependencies(cte_sql, definitions, ctes)
            ctes[name] = cte_sql


def _parse_dependencies(query: str) -> list[str]:
    return " ".join(re.findall(r"-- uses:(.*)", query)).split()


def _source(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
