"""Distributions of numeric columns, aggregated into chart data that stays small at any table size.

Each function takes the profiles of the columns to analyse and reads only those columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from brakesight.functions.sql_text import (
    typed_array,
    aliased_exprs,
    literal,
    lookup,
    quoted,
)
from brakesight.functions.values import finite_or_default
from brakesight.operators.cells import with_column_names, reading_cells
from brakesight.operators.summary import ColumnProfile, get_column_names
from brakesight.sources.tables import create_local_df

_MAX_BINS = 2**62

# Values are binned at 1/64 of the bandwidth, and kernels are truncated at nine bandwidths. The combined
# approximation error is well under 1% of the peak density.
_STEPS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9

_FENCE_IQRS = 1.5
# Tolerance that stops rounding error from turning a value exactly on a fence into an outlier.
_FENCE_MARGIN = 1e-6


def equal_width_bin(value: str, low: str, high: str, n_bins: str | int) -> str:
    """Build SQL for the zero-based bin index among ``n_bins`` from ``low`` to ``high``, with ``high`` in the last."""
    return f"if({low} = {high}, 0, least(floor(({value} - {low}) * {n_bins} / ({high} - {low})), {n_bins} - 1))"


def automatic_bin_count(profile: ColumnProfile) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts. Requires quartiles.

    The count is capped at 2**62 so that bin indices do not overflow. All values are still binned.
    """
    if not profile.varies:
        return 1
    sturges = (profile.n - 1).bit_length() + 1
    iqr = profile.q75 - profile.q25
    if iqr <= 0:
        return sturges
    freedman_diaconis = (
        (profile.max_value - profile.min_value) * profile.n ** (1 / 3) / (2 * iqr)
    )
    return max(sturges, math.ceil(min(_MAX_BINS, freedman_diaconis)))


def histograms(df: DataFrame, profiles: Sequence[ColumnProfile]) -> DataFrame:
    """Return ``n_bins``, ``bin_start`` and ``n_readings`` per ``column`` and non-empty ``bin``. Requires quartiles.

    Empty bins are omitted because a single overflow value can create billions of them.
    """
    columns = get_column_names(profiles)
    bin_params = aliased_exprs(
        low=lookup((profile.min_value for profile in profiles), "column_no"),
        high=lookup((profile.max_value for profile in profiles), "column_no"),
        n_bins=lookup(map(automatic_bin_count, profiles), "column_no", "bigint"),
    )
    counts_df = (
        reading_cells(df, columns)
        .filter("value IS NOT NULL")
        .select("*", *bin_params)
        .groupBy(
            "column_no",
            *aliased_exprs(bin=equal_width_bin("value", "low", "high", "n_bins")),
        )
        .agg(*aliased_exprs(n_readings="count(*)"))
        .select("*", *bin_params)
        .selectExpr(
            "column_no",
            "bin",
            "n_bins",
            "low + bin * (high - low) / n_bins AS bin_start",
            "n_readings",
        )
    )
    return with_column_names(counts_df, columns)


def density_curves(
    df: DataFrame, profiles: Sequence[ColumnProfile], n_points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at ``n_points`` across each non-constant column's range.

    Values are first aggregated into narrow bins, so kernels are evaluated per bin rather than per value.
    """
    profiles = [profile for profile in profiles if profile.varies]
    columns = get_column_names(profiles)
    n = lookup((profile.n for profile in profiles), "column_no")
    low = lookup((profile.min_value for profile in profiles), "column_no")
    step = lookup(
        (
            (profile.max_value - profile.min_value) / (n_points - 1)
            for profile in profiles
        ),
        "column_no",
    )
    bandwidth = lookup(
        (profile.std * profile.n**-0.2 for profile in profiles), "column_no"
    )

    bins_df = (
        reading_cells(df, columns)
        .filter("value IS NOT NULL")
        .groupBy(
            "column_no",
            *aliased_exprs(
                clump=f"floor((value - {low}) / {bandwidth} * {_STEPS_PER_BANDWIDTH})"
            ),
        )
        .agg(*aliased_exprs(weight="count(*)", centre=f"avg(value - {low})"))
    )
    first_idx = (
        f"int(greatest(floor((centre - {bandwidth} * {_KERNEL_RADIUS}) / {step}), 0))"
    )
    last_idx = f"int(least(ceil((centre + {bandwidth} * {_KERNEL_RADIUS}) / {step}), {n_points - 1}))"
    kernels_df = bins_df.selectExpr(
        "*", f"explode(sequence({first_idx}, {last_idx})) AS idx"
    ).selectExpr(
        "column_no",
        "idx",
        f"weight * exp(-pow((idx * {step} - centre) / {bandwidth}, 2) / 2) AS height",
    )
    grid_points = [
        (column_no, idx, 0.0)
        for column_no in range(len(columns))
        for idx in range(n_points)
    ]
    zero_grid_df = create_local_df(
        df.sparkSession, grid_points, "column_no int, idx int, height double"
    )
    agg_exprs = aliased_exprs(
        x=f"{low} + idx * {step}",
        bandwidth=bandwidth,
        density=f"sum(height) / ({n} * {bandwidth} * {literal(math.sqrt(math.tau))})",
    )
    return with_column_names(
        kernels_df.union(zero_grid_df).groupBy("column_no", "idx").agg(*agg_exprs),
        columns,
    )


def count_iqr_outliers(
    df: DataFrame, profiles: Sequence[ColumnProfile], source_col: str
) -> DataFrame:
    """Return Tukey's fences, low and high outlier counts, and ``n_sources`` per ``column``. Requires quartiles.

    ``n_sources`` is the number of distinct ``source_col`` values among rows with an outlier.
    """
    low_fences = [
        profile.q25 - _FENCE_IQRS * (profile.q75 - profile.q25) for profile in profiles
    ]
    high_fences = [
        profile.q75 + _FENCE_IQRS * (profile.q75 - profile.q25) for profile in profiles
    ]
    is_low = f"value < {lookup((fence - _FENCE_MARGIN for fence in low_fences), 'column_no')}"
    is_high = f"value > {lookup((fence + _FENCE_MARGIN for fence in high_fences), 'column_no')}"
    counts_df = (
        reading_cells(df, get_column_names(profiles), [source_col])
        .filter(f"{is_low} OR {is_high}")
        .groupBy("column_no", source_col)
        .agg(*aliased_exprs(n="count(*)", n_low=f"count_if({is_low})"))
        .groupBy("column_no")
        .agg(
            *aliased_exprs(
                n_low="sum(n_low)",
                n_high="sum(n - n_low)",
                n_sources=f"count({quoted(source_col)})",
            )
        )
    )
    fences_df = create_local_df(
        df.sparkSession,
        [
            (i, profile.column, profile.skew, low_fences[i], high_fences[i])
            for i, profile in enumerate(profiles)
        ],
        "column_no int, column string, skew double, low_fence double, high_fence double",
    )
    joined_df = fences_df.join(broadcast(counts_df), "column_no", "left")
    return joined_df.drop("column_no").fillna(0, ["n_low", "n_high", "n_sources"])


def pairwise_histograms(
    df: DataFrame, pairs: Sequence[tuple[str, str]], n_bins: int = 50
) -> DataFrame:
    """Compute 2D histograms for scatter plots: ``n_points`` per column pair and non-empty bin (``bin_a``, ``bin_b``).

    Each pair's bin ranges are derived from the rows where both values are present.
    """
    coordinates = (
        ", ".join(finite_or_default(f"double({quoted(name)})") for name in pair)
        for pair in pairs
    )
    points_expr = typed_array(
        (f"struct({point})" for point in coordinates), "struct<a: double, b: double>"
    )
    points_df = (
        df.selectExpr(f"posexplode({points_expr}) AS (pair_no, point)")
        .select("pair_no", "point.*")
        .dropna()
    )
    bounds_df = points_df.groupBy("pair_no").agg(
        *aliased_exprs(low_a="min(a)", high_a="max(a)", low_b="min(b)", high_b="max(b)")
    )
    bin_exprs = {
        f"bin_{axis}": f"int({equal_width_bin(axis, f'low_{axis}', f'high_{axis}', n_bins)})"
        for axis in "ab"
    }
    counts_df = (
        points_df.join(broadcast(bounds_df), "pair_no")
        .groupBy("pair_no", *aliased_exprs(**bin_exprs))
        .count()
    )
    return counts_df.selectExpr(
        f"{lookup((a for a, _ in pairs), 'pair_no', 'string')} AS column_a",
        f"{lookup((b for _, b in pairs), 'pair_no', 'string')} AS column_b",
        *bin_exprs,
        "count AS n_points",
    )
