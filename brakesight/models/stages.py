"""MLlib stages for imputation, correlation-based feature selection and repair cost, for custom pipelines and tuners."""

from dataclasses import astuple

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from brakesight.functions.costs import DEFAULT_COST_MATRIX, CostMatrix
from brakesight.functions.sql_text import aliased_exprs, quoted
from brakesight.operators.correlation import SCREENED_COLUMNS, STRONG_CORRELATION
from brakesight.operators.filling import Fill, FillPlan, fit_fills
from brakesight.operators.outcomes import outcome_counts
from brakesight.operators.selection import redundant_columns
from brakesight.operators.summary import select_most_complete, profile_columns


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and support saving and loading."""

    _defaults = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**params)


class MissingValueImputerModel(_Stage, Model):
    """Imputes missing values with the fitted fill values."""

    fills = _param("fills", "the fields of each column's fill")

    @property
    def plan(self) -> FillPlan:
        """The imputation plan. Its ``audit`` describes how each fill value was chosen."""
        return FillPlan([Fill(*fields) for fields in self.getOrDefault(self.fills)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.plan.apply(dataset)


class MissingValueImputer(_Stage, Estimator, HasInputCols):
    """Fits a fill value for each column in ``inputCols`` using :func:`fit_fills`."""

    fillBinary = _param(
        "fillBinary", "whether columns of zeros and ones are filled too"
    )
    _defaults = {"fillBinary": True}

    def _fit(self, dataset: DataFrame) -> MissingValueImputerModel:
        plan = fit_fills(
            dataset, self.getInputCols(), self.getOrDefault(self.fillBinary)
        )
        return MissingValueImputerModel(fills=[astuple(fill) for fill in plan.fills])


class CorrelationSelectorModel(_Stage, Model):
    """Drops the columns identified as redundant during fitting."""

    dropped = _param("dropped", "the names of the columns to drop")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.dropped))


class CorrelationSelector(_Stage, Estimator, HasInputCols):
    """Identifies redundant columns in ``inputCols`` using :func:`redundant_columns`."""

    method = _param("method", "'spearman' or 'pearson'")
    keep = _param("keep", "'higher_variance', 'first' or 'lower_missing'")
    threshold = _param(
        "threshold", "the absolute correlation from which a pair is broken up"
    )
    numScreened = _param(
        "numScreened",
        "how many of the most complete columns are screened; None for all",
    )
    _defaults = {
        "method": "spearman",
        "keep": "higher_variance",
        "threshold": STRONG_CORRELATION,
        "numScreened": SCREENED_COLUMNS,
    }

    def _fit(self, dataset: DataFrame) -> CorrelationSelectorModel:
        candidates = select_most_complete(
            profile_columns(dataset, self.getInputCols()),
            self.getOrDefault(self.numScreened),
        )
        drops = redundant_columns(
            dataset,
            candidates,
            *map(self.getOrDefault, (self.method, self.keep, self.threshold))
        )
        return CorrelationSelectorModel(dropped=[drop.dropped for drop in drops])


class CostEvaluator(_Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Evaluates the repair cost of 0/1 predictions, for use with ``TrainValidationSplit`` and ``CrossValidator``."""

    prices = _param(
        "prices", "dollars for a fault caught, a needless inspection and a fault missed"
    )
    _defaults = {"prices": astuple(DEFAULT_COST_MATRIX)}

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions_df = dataset.select(
            *aliased_exprs(
                label=quoted(self.getLabelCol()), flag=quoted(self.getPredictionCol())
            )
        )
        return float(
            outcome_counts(
                predictions_df,
                [],
                "(flag = 1)",
                CostMatrix(*self.getOrDefault(self.prices)),
            )
            .first()
            .cost
        )
