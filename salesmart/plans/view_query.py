"""The sales view as one SQL query, derived from the declared tables and references."""

from __future__ import annotations

from salesmart.schemas import SALES_VIEW_SCHEMA, WAREHOUSE


def _spellings(column: str, role: str) -> list[str]:
    """Names under which ``role``'s tables may hold a view column: customer_country is a country_name."""
    short = column.removeprefix(f"{role}_")
    return [column] if short == column else [column, short, f"{short}_name"]


def _locate(column: str) -> tuple[str, list[tuple[str, str]]]:
    """Where a view column is stored, and the joins that lead there from the fact, as (alias, SQL)."""
    if column in WAREHOUSE["fact_sales"].schema.names:
        return f"fact.{column}", []
    waiting = [("fact_sales", "fact", "", [])]
    for table, alias, role, path in waiting:
        names = _spellings(column, role)
        for name in names if role else []:
            if name in WAREHOUSE[table].schema.names:
                return f"{alias}.{name}", path
        for own, parent, key in WAREHOUSE[table].references:
            if parent in WAREHOUSE:
                kind = "JOIN" if own in WAREHOUSE[table].not_null else "LEFT JOIN"
                step = f"{role}_{parent.removeprefix('dim_')}" if role else parent.removeprefix("dim_")
                join = f"{kind} {parent} AS {step} ON {step}.{key} = {alias}.{own}"
                waiting.append((parent, step, role or step, [*path, (step, join)]))
    raise KeyError(column)


def sales_view_query() -> str:
    """SQL for the flattened sales view; each dimension that it reads is joined once."""
    columns, joins = [], {}
    for column in SALES_VIEW_SCHEMA.names:
        place, path = _locate(column)
        columns.append(f"{place} AS {column}")
        joins.update(path)
    return "SELECT " + ",\n       ".join(columns) + "\nFROM fact_sales AS fact\n" + "\n".join(joins.values())
