"""SQL expressions that format values for reports."""


def format_currency(dollars: str) -> str:
    """Format dollars in thousands, truncated towards zero: 58900 gives '$58k' and -3900 gives '$-3k'.

    The amount is first rounded to six decimal places to absorb floating-point error, so a fitted value of
    7999.9999999999 gives '$8k'.
    """
    thousands = f"(round({dollars}, 6) / 1000)"
    return f"concat('$', string(try_cast({thousands} - {thousands} % 1 AS decimal(38, 0))), 'k')"


def cardinality_level(n_distinct: str) -> str:
    """Bucket a distinct count as 'high' (above 100), 'medium' (above 10) or 'low'."""
    return f"CASE WHEN {n_distinct} > 100 THEN 'high' WHEN {n_distinct} > 10 THEN 'medium' ELSE 'low' END"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its calendar month."""
    return f"trunc(date({timestamp}), 'month')"
