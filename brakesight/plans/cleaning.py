"""Cleaning jobs for the truck register and readouts: null normalisation, type inference, labels and imputation."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.costs import DEFAULT_COST_MATRIX, CostMatrix
from brakesight.functions.labels import label_weight, get_labelled_rows
from brakesight.functions.sql_text import aliased_exprs, quoted
from brakesight.functions.values import array_count_if, is_number, null_if_missing
from brakesight.operators.cells import value_array
from brakesight.operators.filling import FillPlan, fit_category_fills, fit_fills
from brakesight.operators.roles import (
    coerce_to_numbers,
    profile_column_roles,
    normalise_missing,
)
from brakesight.sources.store import save_table
from brakesight.sources.tables import (
    read_both_readouts,
    read_readouts,
    read_trucks,
    union_with_source,
)
from brakesight.sources.workspace import resolve_output_folder

NUMBER_ATTRIBUTES = (
    "payload_kg",
    "axle_count",
    "build_year",
    "odometer_km",
    "tank_bar",
    "has_trailer",
)


def normalise_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the register with null and add ``n_missing`` for each truck."""
    trucks, attributes = read_trucks(spark, data_dir)
    n_missing = " + ".join(f"int({quoted(name)} IS NULL)" for name in attributes)
    return normalise_missing(trucks, attributes).select(
        "*", *aliased_exprs(n_missing=n_missing)
    )


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each register and training set column as numeric, binary or categorical, using all its values."""
    trucks, attributes = read_trucks(spark, data_dir)
    previous, sensors = read_readouts(spark, data_dir, "previous")
    roles = {
        "trucks": profile_column_roles(trucks, attributes),
        "readouts_previous": profile_column_roles(previous, ["class", *sensors]),
    }
    return (
        union_with_source(roles, "table_name")
        .drop("n_rows")
        .withColumnRenamed("column", "column_name")
    )


def coerce_text_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the register's numeric attributes. ``n_rejected`` counts each truck's unparseable values."""
    trucks, _ = read_trucks(spark, data_dir)
    is_rejected = f"{null_if_missing('item')} IS NOT NULL AND NOT {is_number('item')}"
    n_rejected = array_count_if(value_array(NUMBER_ATTRIBUTES, "string"), is_rejected)
    with_rejected_count = trucks.select(
        "truck_id", *NUMBER_ATTRIBUTES, *aliased_exprs(n_rejected=n_rejected)
    )
    return coerce_to_numbers(with_rejected_count, NUMBER_ATTRIBUTES)


def encode_labels_and_weights(
    spark: SparkSession, data_dir: str, costs: CostMatrix = DEFAULT_COST_MATRIX
) -> DataFrame:
    """Return each labelled readout's 0/1 label and weight. Positives get the missed-fault to inspection cost ratio."""
    previous, present, _ = read_both_readouts(spark, data_dir)
    classes = {
        "previous": previous.select("readout_id", "class"),
        "present": present.select("readout_id", "class"),
    }
    weight = aliased_exprs(weight=label_weight(costs.positive_weight))
    return get_labelled_rows(union_with_source(classes, "dataset")).select(
        "dataset", "readout_id", "label", *weight
    )


def fill_sensors_by_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the training set's numeric sensors with the mean if symmetric and the median if skewed.

    Writes the full table to ``filled`` and returns one row per imputed cell.
    """
    previous, sensors = read_readouts(spark, data_dir, "previous")
    return _impute_and_write(
        previous,
        fit_fills(previous, sensors),
        resolve_output_folder(spark, output_dir, "fill"),
    )


def fill_present_from_previous(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Impute the present year with values fitted on the previous years to avoid test set leakage.

    Binary sensors are imputed with their mode. Fill values are saved to ``fills`` and reused by later runs with
    ``refit=False``. Writes the full table to ``filled`` and returns one row per imputed cell.
    """
    folder = resolve_output_folder(spark, output_dir, "fill-present")
    if refit:
        fit_fills(*read_readouts(spark, data_dir, "previous"), fill_binary=True).save(
            spark, f"{folder}/fills"
        )
    present, _ = read_readouts(spark, data_dir, "present")
    return _impute_and_write(present, FillPlan.load(spark, f"{folder}/fills"), folder)


def fill_categories_by_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the register's categorical attributes, imputing the majority value, or 'Missing' if there is none."""
    trucks, attributes = read_trucks(spark, data_dir)
    filled = fit_category_fills(trucks, attributes).filled_categories(
        trucks, "truck_id"
    )
    return filled.withColumnRenamed("column", "attribute")


def register_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation method and supporting statistic for each incomplete numeric or categorical attribute."""
    audit = fit_fills(*read_trucks(spark, data_dir)).audit(spark)
    return audit.filter("n_missing > 0").withColumnRenamed("column", "attribute")


def fill_truck_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full register, imputed as reported by :func:`register_fill_audit`.

    Non-categorical attributes are cast to numbers. Binary and empty attributes are not imputed and keep their nulls.
    """
    trucks, attributes = read_trucks(spark, data_dir)
    plan = fit_fills(trucks, attributes)
    return coerce_to_numbers(
        plan.apply(trucks), [name for name in attributes if name not in plan.texts]
    )


def _impute_and_write(readouts: DataFrame, plan: FillPlan, folder: str) -> DataFrame:
    save_table(plan.apply(readouts), f"{folder}/filled")
    return plan.filled_readings(readouts, "readout_id").withColumnRenamed(
        "column", "sensor"
    )
