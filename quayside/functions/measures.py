"""Shared Spark SQL expressions that must be consistent across tables."""


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer, independent of the session time zone."""
    return f"year({date}) * 10000 + month({date}) * 100 + day({date})"


def year_month(date: str) -> str:
    """Format a date as yyyy-MM."""
    return f"left(CAST({date} AS STRING), 7)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round half away from zero to four decimals; null if `denominator` is zero or null."""
    return f"round(try_divide({numerator}, {denominator}), 4)"


def savings_ratio(savings: str, historical_cost: str) -> str:
    """Compute the rounded ratio of savings to historical cost; null unless that cost is positive."""
    return f"if({historical_cost} > 0, {rounded_ratio(savings, historical_cost)}, NULL)"


def truncated_mean(column: str) -> str:
    """Aggregate an integer column to its mean, truncated toward zero."""
    return f"CAST(sum({column}) DIV nullif(count({column}), 0) AS INT)"
