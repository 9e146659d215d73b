"""Tests for PCA against a reference SVD, plus an exact nearest-neighbour helper for checking embeddings."""

import numpy as np
import pyarrow as pa
import pytest
from brakesight.plans import projection
from tests.support import (
    filter_labelled_readouts,
    load_table,
    get_sensor_readings,
    to_spark_rows,
)


class ReferencePCA:
    """In-memory reference implementation of two-component PCA on sensor readouts."""

    def __init__(self, readouts):
        readings = get_sensor_readings(readouts)
        readings = readings.loc[
            :,
            (readings.notna() & ~readings.isin([0, 1])).any()
            & (readings.nunique() > 1),
        ]
        self.medians = readings.median()
        imputed = readings.fillna(self.medians)
        self.means = imputed.mean()
        self.spreads = imputed.std(ddof=0)
        _, singular_values, components = np.linalg.svd(
            self.scaled(readouts), full_matrices=False
        )
        self.ratios = singular_values[:2] ** 2 / np.sum(singular_values**2)
        self.loadings = np.array(
            [
                component * np.sign(component[np.abs(component).round(9).argmax()])
                for component in components[:2]
            ]
        )

    def scaled(self, readouts):
        return (
            (
                get_sensor_readings(readouts)[self.medians.index].fillna(self.medians)
                - self.means
            )
            / self.spreads
        ).to_numpy()

    def scores(self, readouts):
        return self.scaled(readouts) @ self.loadings.T


def load_readouts(data_dir, dataset):
    return (
        load_table(data_dir, f"readouts_{dataset}")
        .to_pandas()
        .sort_values("readout_id")
    )


def find_nearest_neighbours(points, n_neighbours=15):
    points = np.asarray(points)
    return (
        np.square(points[:, None] - points)
        .sum(axis=2)
        .argsort()[:, 1 : n_neighbours + 1]
    )


def test_scores_and_loadings(spark, data_dir):
    previous = load_readouts(data_dir, "previous")
    reference_pca = ReferencePCA(previous)
    scores = (
        projection.compute_pca_scores(spark, data_dir)
        .toPandas()
        .sort_values("readout_id")
    )
    np.testing.assert_allclose(
        scores[["pc1", "pc2"]], reference_pca.scores(previous), atol=1e-6
    )
    explained_variance = projection.compute_pca_explained_variance(
        spark, data_dir
    ).toPandas()
    loadings = explained_variance.pivot(
        index="component", columns="sensor", values="loading"
    )
    np.testing.assert_allclose(loadings, reference_pca.loadings, atol=1e-7)
    np.testing.assert_allclose(
        explained_variance.groupby("component").variance_ratio.max(),
        reference_pca.ratios,
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        explained_variance.total_ratio, reference_pca.ratios.sum(), rtol=1e-6
    )


@pytest.mark.runs(job=projection.pca_class_density)
def test_class_density(result, data_dir):
    present = filter_labelled_readouts(load_readouts(data_dir, "present"))
    x, y = np.floor(ReferencePCA(present).scores(present)).T
    expected = present.assign(x=x, y=y).groupby(["label", "x", "y"]).size().to_dict()
    assert {row[:3]: row.n_readouts for row in to_spark_rows(result)} == expected


@pytest.mark.runs(job=projection.pca_outliers)
def test_outliers(result, data_dir):
    reference_pca = ReferencePCA(load_readouts(data_dir, "previous"))
    present = load_readouts(data_dir, "present")
    distances = np.linalg.norm(
        reference_pca.scaled(present)
        - reference_pca.scores(present) @ reference_pca.loadings,
        axis=1,
    )
    expected = present.assign(distance=distances.round(9)).nlargest(100, "distance")
    actual = {row.readout_id: row.distance for row in to_spark_rows(result)}
    assert actual == pytest.approx(
        dict(zip(expected.readout_id, expected.distance, strict=True))
    )
