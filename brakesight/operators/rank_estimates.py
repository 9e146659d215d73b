"""Approximate Spearman correlation for wide tables with bounded error, in two scans that shuffle only counts and sums.

Each column is split into roughly equal-frequency bins. The first scan counts each bin over the non-missing rows of
every other column, giving its average rank for each column pair. The second scan sums the products of these ranks.

Binned ranks are the projection of the exact ranks onto the bins, so the counts bound the angle between the two
vectors, and a correlation's error is at most the sum of its two columns' angles. The few pairs whose bound exceeds
the tolerance, because their shared rows are concentrated in a few bins, fall back to exact ranking.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame

from brakesight.operators.correlation import Correlations, rank_sums
from brakesight.operators.folding import aggregate_blocks
from brakesight.operators.ranks import centred_ranks
from brakesight.operators.sketches import estimate_cut_points
from brakesight.operators.summary import ColumnProfile, get_column_names


@dataclass(frozen=True)
class _Bins:
    """Histogram bins, indexed consecutively across all columns. Each column's last bin holds its missing values."""

    upper_edges: Sequence[np.ndarray]

    @classmethod
    def at(cls, cut_points: Sequence[np.ndarray]) -> "_Bins":
        """Build bins with the cut points as upper edges. A repeated cut point gets its own bin."""
        repeated = [points[1:][points[1:] == points[:-1]] for points in cut_points]
        extra_edges = [
            np.append(np.nextafter(points, -np.inf), np.inf) for points in repeated
        ]
        return cls(
            [
                np.union1d(points, extra)
                for points, extra in zip(cut_points, extra_edges, strict=True)
            ]
        )

    @property
    def starts(self) -> np.ndarray:
        """The index of each column's first bin, followed by the total bin count."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.upper_edges)])

    def can_differ(self, column_no: int) -> np.ndarray:
        """Return a mask of the column's bins that can hold more than one distinct value."""
        edges = self.upper_edges[column_no]
        return np.append(True, np.nextafter(edges[1:], -np.inf) > edges[:-1])

    def of(self, block: np.ndarray) -> np.ndarray:
        """Return the bin index of each cell as a columns-by-rows matrix."""
        bin_indices = np.empty(block.shape[::-1], np.intp)
        for column_no, (edges, start) in enumerate(
            zip(self.upper_edges, self.starts, strict=False)
        ):
            bin_indices[column_no] = start + np.searchsorted(edges, block[:, column_no])
        return bin_indices

    def counts(self, block: np.ndarray) -> np.ndarray:
        """For each column, return all bin counts over the rows where that column is not missing."""
        bin_indices = self.of(block).T.copy()
        n_bins = self.starts[-1]
        counts = np.tile(
            np.bincount(bin_indices.ravel(), minlength=n_bins), (block.shape[1], 1)
        )
        for column_no, is_missing in enumerate(np.isnan(block).T):
            counts[column_no] -= np.bincount(
                bin_indices[is_missing].ravel(), minlength=n_bins
            )
        return counts


def estimate_spearman(
    df: DataFrame,
    profiles: Sequence[ColumnProfile],
    tolerance: float = 0.029,
    min_rows: int = 200,
    n_bins: int = 256,
) -> Correlations:
    """Estimate Spearman correlations, accurate to ``tolerance`` for pairs that share at least ``min_rows`` rows.

    Each task holds ``n_bins`` values per ordered column pair, regardless of the row count.
    """
    columns = get_column_names(profiles)
    n_columns = len(profiles)
    if n_columns < 2:
        return Correlations.undefined()
    bins = _Bins.at(estimate_cut_points(df, columns, n_bins, profiles[0].n_rows))
    counts = aggregate_blocks(df, columns, bins.counts, (n_columns, bins.starts[-1]))

    # ranks[b] holds the rank of every bin over the rows where column b is not missing.
    ranks = np.zeros(counts.shape, np.float32)
    n, sum_squares, max_residual = np.zeros((3, n_columns, n_columns))
    for column_no, (start, end) in enumerate(pairwise(bins.starts)):
        bin_counts = counts[:, start : end - 1]
        ranks[:, start : end - 1] = bin_ranks = centred_ranks(bin_counts)
        n[column_no], sum_squares[column_no] = bin_counts.sum(axis=1), (
            bin_counts * bin_ranks**2
        ).sum(axis=1)
        # Upper bound on what exact ranking within each bin could add to the sum of squares.
        max_residual[column_no] = (
            (bin_counts**3 - bin_counts) / 3 @ bins.can_differ(column_no)
        )

    def sum_rank_products(block: np.ndarray) -> np.ndarray:
        bin_indices = bins.of(block)
        pairs = combinations_with_replacement(range(n_columns), 2)
        return np.array(
            [
                [ranks[b].take(bin_indices[a]) @ ranks[a].take(bin_indices[b])]
                for a, b in pairs
            ],
            float,
        )

    a, b = np.triu_indices(n_columns)
    products = aggregate_blocks(df, columns, sum_rank_products, (len(a), 1))
    sums = np.column_stack([n[a, b], sum_squares[a, b], sum_squares[b, a], products])
    estimates = Correlations.undefined(columns).with_sums(a, b, sums)

    angles = np.arctan2(np.sqrt(max_residual), np.sqrt(sum_squares))
    may_vary = sum_squares + max_residual > 0
    a, b = np.nonzero(
        np.triu(
            (angles + angles.T > tolerance) & may_vary & may_vary.T & (n >= min_rows), 1
        )
    )
    return (
        estimates.with_sums(a, b, rank_sums(df, profiles, a, b))
        if len(a)
        else estimates
    )
