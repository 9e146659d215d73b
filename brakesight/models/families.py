"""Compare logistic regression, a random forest and gradient-boosted trees fitted on the same examples."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brakesight.functions.sql_text import literal
from brakesight.functions.values import signed_log
from brakesight.models.boosting import BoostingSettings, weighted_rows, with_scores
from brakesight.models.features import GAP, Examples
from brakesight.models.fitting import fit_together
from brakesight.session import run_concurrently
from brakesight.sources.tables import union_with_source


def _prepare_linear_features(vectors: DataFrame) -> DataFrame:
    """Log-scale the readings, fill missing values with 0, and append a missing-value indicator for each sensor."""
    is_missing = f"value = {literal(GAP)}"
    log_values = (
        f"transform(features, value -> if({is_missing}, 0D, {signed_log('value')}))"
    )
    missing_indicators = f"transform(features, value -> double({is_missing}))"
    arrays_df = vectors.withColumn("features", vector_to_array("features"))
    return arrays_df.withColumn(
        "features", array_to_vector(expr(f"concat({log_values}, {missing_indicators})"))
    )


def _fit_and_score_linear(
    examples: Examples, vectors: DataFrame, settings: BoostingSettings
) -> DataFrame:
    train_df = weighted_rows(examples, settings.positive_weight)
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.1, maxIter=30, tol=1e-4
    )
    return with_scores(
        estimator.fit(_prepare_linear_features(train_df)),
        _prepare_linear_features(vectors),
    )


def _fit_and_score_forest(
    examples: Examples, vectors: DataFrame, settings: BoostingSettings
) -> DataFrame:
    estimator = RandomForestClassifier(
        weightCol="weight",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return with_scores(
        estimator.fit(weighted_rows(examples, settings.positive_weight)), vectors
    )


def _fit_and_score_boosted(
    examples: Examples, vectors: DataFrame, settings: BoostingSettings
) -> DataFrame:
    ((model, _),) = fit_together(
        examples, [settings.estimator()], settings.positive_weight
    )
    return with_scores(model, vectors)


_FAMILIES = {
    "linear": _fit_and_score_linear,
    "forest": _fit_and_score_forest,
    "boosted": _fit_and_score_boosted,
}


def fit_and_score_families(
    examples: Examples, vectors: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Train all models concurrently with the configured class weight, and score ``vectors`` once per ``family``."""
    jobs = [
        partial(fit_and_score, examples, vectors, settings)
        for fit_and_score in _FAMILIES.values()
    ]
    return union_with_source(
        dict(zip(_FAMILIES, run_concurrently(vectors.sparkSession, jobs), strict=True)),
        "family",
    )
