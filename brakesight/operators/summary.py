"""Descriptive statistics of numeric columns."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brakesight.functions.formats import percentage
from brakesight.functions.sql_text import UNBOUNDED_FRAME, aliased_exprs, literal, over
from brakesight.operators.cells import with_column_names, reading_cells
from brakesight.operators.quantiles import COARSE_BIN, exact_quantiles

_COUNTS = {
    "n_rows": "count(*)",
    "n": "count(value)",
    "is_numeric": "bool_or(value != 0 AND value != 1)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}

# Mean and second (m2) and third (m3) central moments of values divided by their shared scale factor, ``unit``.
_MOMENTS = {
    "mean": "avg(scaled)",
    "m2": "var_pop(scaled)",
    "m3": "coalesce(skewness(scaled), 0D) * pow(var_pop(scaled), 1.5D)",
}

_COUNT_STATISTICS = {
    "n": "n",
    "n_missing": "n_rows - n",
    "missing_pct": percentage("n_rows - n", "n_rows"),
    "is_numeric": "coalesce(is_numeric, false)",
}

_MOMENT_STATISTICS = {
    "mean": "if(min_value = max_value, min_value, mean * unit)",
    "std": "CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D ELSE sqrt(m2 * n / (n - 1)) * unit END",
    "skew": """CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0D
        ELSE try_divide(m3 * sqrt(n * (n - 1D)), pow(m2, 1.5D) * (n - 2)) END""",
}

_RANGE = ("min_value", "max_value")

# A distribution is treated as symmetric if its absolute skewness is below this threshold.
SKEWNESS_THRESHOLD = 0.5


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics for one column, as returned by :func:`summarise`. Statistics that were not requested are None."""

    column: str
    n: int = 0
    n_missing: int = 0
    missing_pct: float | None = None
    is_numeric: bool = False
    mean: float | None = None
    std: float | None = None
    skew: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    q25: float | None = None
    median: float | None = None
    q75: float | None = None

    @property
    def n_rows(self) -> int:
        """The number of rows in the table."""
        return self.n + self.n_missing

    @property
    def varies(self) -> bool:
        """Whether the column has at least two distinct values."""
        return self.min_value != self.max_value

    @property
    def is_symmetric(self) -> bool:
        """Whether skewness is defined and its absolute value is below ``SKEWNESS_THRESHOLD``."""
        return self.skew is not None and abs(self.skew) < SKEWNESS_THRESHOLD

    def filled_with(self, value: float) -> "ColumnProfile":
        """Return the counts, mean, std and range after imputing ``value``, which must be within the column's range."""
        delta = value - self.mean
        dof = max(self.n_rows - 1, 1)
        within_std = (self.std or 0.0) * math.sqrt((self.n - 1) / dof)
        between_std = delta * math.sqrt(self.n * self.n_missing / self.n_rows / dof)
        return ColumnProfile(
            self.column,
            self.n_rows,
            missing_pct=0.0,
            is_numeric=self.is_numeric,
            mean=self.mean + delta * (self.n_missing / self.n_rows),
            std=math.hypot(within_std, between_std) if self.n_rows > 1 else None,
            min_value=self.min_value,
            max_value=self.max_value,
        )


def summarise(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per group and ``column`` with the :class:`ColumnProfile` fields and the named exact quantiles.

    Null, NaN and infinite values count as missing. ``std`` is the sample standard deviation. ``skew`` is the
    bias-adjusted sample skewness: null for fewer than three values, 0 for a constant column. ``is_numeric`` is false
    for a column of only zeros and ones. Empty input produces an empty result.
    """
    keys = [*group_by, "column_no"]
    cells = reading_cells(df, columns, group_by).select(
        "*", *aliased_exprs(unit=_scale_factor("abs(value)"))
    )
    # When quantiles are requested, one scan computes both their histogram and the per-bin moments.
    bin_keys = ["unit", *aliased_exprs(bin=COARSE_BIN)] if quantiles else ["unit"]
    bin_stats = (
        cells.selectExpr("*", "value / unit AS scaled")
        .groupBy(*keys, *bin_keys)
        .agg(*aliased_exprs(**_COUNTS, **_MOMENTS))
    )
    pooled = _with_pooled_moments(bin_stats, keys)
    if quantiles:
        group_stats = exact_quantiles(
            df, columns, group_by, pooled, quantiles, ["pooled"]
        )
    else:
        group_stats = pooled.groupBy(*keys).agg(*aliased_exprs(pooled="first(pooled)"))
    stat_exprs = aliased_exprs(**_COUNT_STATISTICS, **_MOMENT_STATISTICS)
    return with_column_names(
        group_stats.selectExpr("*", "pooled.*").select(
            *keys, *stat_exprs, *_RANGE, *(quantiles or ())
        ),
        columns,
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] | None = None
) -> list[ColumnProfile]:
    """Summarise the whole table and return one profile per column, in the order of ``columns``."""
    return _as_profiles(summarise(df, columns, quantiles=quantiles), columns)


def profile_counts(df: DataFrame, columns: Sequence[str]) -> list[ColumnProfile]:
    """Return profiles without moments, sufficient for selecting and correlating the most complete columns."""
    counts = (
        reading_cells(df, columns).groupBy("column_no").agg(*aliased_exprs(**_COUNTS))
    )
    return _as_profiles(
        with_column_names(
            counts.select("column_no", *aliased_exprs(**_COUNT_STATISTICS), *_RANGE),
            columns,
        ),
        columns,
    )


def select_most_complete(
    profiles: Iterable[ColumnProfile], limit: int | None = None
) -> list[ColumnProfile]:
    """Return the numeric profiles sorted by descending non-missing count, then by name, up to ``limit`` if given."""
    numeric = (profile for profile in profiles if profile.is_numeric)
    return sorted(numeric, key=lambda profile: (-profile.n, profile.column))[:limit]


def get_column_names(profiles: Iterable[ColumnProfile]) -> list[str]:
    """Return the column name of each profile."""
    return [profile.column for profile in profiles]


def _as_profiles(summary: DataFrame, columns: Sequence[str]) -> list[ColumnProfile]:
    profiles_by_column = {
        row.column: ColumnProfile(**row.asDict()) for row in summary.collect()
    }
    return [profiles_by_column.get(name) or ColumnProfile(name) for name in columns]


def _scale_factor(magnitude: str) -> str:
    """Return SQL for a power-of-two scale that avoids overflow and underflow up to the sixth power; usually 1."""
    is_extreme = f"{magnitude} > {literal(2.0**64)} OR {magnitude} < {literal(2.0**-64)} AND {magnitude} > 0"
    return f"if({is_extreme}, pow(2D, 128 * greatest(-7D, least(7D, rint(log2({magnitude}) / 128)))), 1D)"


def _with_pooled_moments(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``pooled`` struct to each bin with the moments of its whole group."""
    window = over(keys, ["min_value"], UNBOUNDED_FRAME)

    def weighted_mean(expr: str) -> str:
        return f"sum(n * ({expr})) {window} / greatest(sum(n) {window}, 1)"

    pooled = f"""struct(
        sum(n_rows) {window} AS n_rows,
        sum(n) {window} AS n,
        max(is_numeric) {window} AS is_numeric,
        min(min_value) {window} AS min_value,
        max(max_value) {window} AS max_value,
        group_unit AS unit,
        {weighted_mean("mean")} AS mean,
        {weighted_mean("m2 + gap * gap")} AS m2,
        {weighted_mean("m3 + gap * (3 * m2 + gap * gap)")} AS m3)"""
    with_magnitude = bins.select(
        "*", *aliased_exprs(largest=f"max(greatest(-min_value, max_value)) {window}")
    )
    ratio = "least(unit / group_unit, 1D)"
    rescaled = with_magnitude.select(
        "*", *aliased_exprs(group_unit=_scale_factor("largest"))
    ).withColumns(
        {
            name: F.expr(f"{name} * pow({ratio}, {power})")
            for power, name in enumerate(_MOMENTS, 1)
        }
    )
    return rescaled.select(
        "*", *aliased_exprs(gap=f"mean - {weighted_mean('mean')}")
    ).select("*", *aliased_exprs(pooled=pooled))
