"""Shared SQL fragments for the jobs' DuckDB reference queries. Each input table is a view of the same name.

These deliberately share no code with the jobs and favour simplicity over scalability.
"""

IS_LABELLED = "class NOT IN ('', 'na', 'NA')"

CSV_NULL_VALUES = """('', 'na', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
    '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

SENSOR_NAMES = "(SELECT printf('s%03d', range) AS sensor FROM range(1, 171))"

ALL_READOUTS = """(
    SELECT 'previous' AS dataset, * FROM readouts_previous
    UNION ALL BY NAME SELECT 'present' AS dataset, * FROM readouts_present)"""

LABELLED_SCORES = (
    "(SELECT * FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"
)

THRESHOLD_GRID = "(SELECT range::INT AS idx, 0.001::DOUBLE + range * 0.0005::DOUBLE AS threshold FROM range(198))"

CARDINALITY_LEVEL = "CASE WHEN n_distinct > 100 THEN 'high' WHEN n_distinct > 10 THEN 'medium' ELSE 'low' END"


def number(expr: str) -> str:
    """Build an expression that parses a string as a double, or yields null if it is not numeric."""
    whitespace = r"[ \t\n\v\f\r]*"
    decimal = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    pattern = rf"^{whitespace}([+-]?({decimal}|(?i:inf|infinity))){whitespace}$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


UNPIVOTED_ATTRIBUTES = f"""(
    SELECT truck_id, attribute, if(cell IN ('', 'na', 'NA'), NULL, cell) AS value, {number("cell")} AS number
    FROM trucks UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (truck_id, depot_id)))))"""

CATEGORY_STATS = f"""(
    SELECT attribute, count(value) AS n_present, count(*) - count(value) AS n_missing,
        count(DISTINCT value) AS n_distinct, max(n_equal) / n_present AS top_share,
        if(top_share > 0.5, mode(value), NULL) AS dominant_value
    FROM (SELECT *, count(value) OVER (PARTITION BY attribute, value) AS n_equal FROM {UNPIVOTED_ATTRIBUTES})
    GROUP BY attribute HAVING count(number) < count(value))"""


def build_sensor_unpivot_sql(readouts: str) -> str:
    """Build a subquery that unpivots to one row per readout and ``sensor``, with ``x`` the finite reading or null."""
    return f"""(
        SELECT * EXCLUDE (cell), if(isfinite(cell), cell, NULL) AS x
        FROM {readouts} UNPIVOT INCLUDE NULLS (cell FOR sensor IN (COLUMNS('^s[0-9]{{3}}$'))))"""


def build_statistics_sql(relation: str, group_keys: str = "sensor") -> str:
    """Build a subquery that computes descriptive statistics of ``x`` per group."""
    return f"""(
        SELECT {group_keys}, count(*) AS n_rows, count(x) AS n, count(*) - count(x) AS n_missing,
            coalesce(bool_or(x NOT IN (0, 1)), false) AS is_numeric,
            favg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value,
            quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
            CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0
                ELSE avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 * sqrt(n * (n - 1.0)) / (n - 2) END AS skew,
            if(abs(skew) < 0.5, 'mean', 'median') AS method, if(abs(skew) < 0.5, mean, median) AS fill_value
        FROM (SELECT *, x - favg(x) OVER (PARTITION BY {group_keys}) AS deviation FROM {relation})
        GROUP BY {group_keys})"""


def build_profile_ctes(readouts: str = "readouts_previous") -> str:
    """Build the CTEs ``cells``, ``stats`` and ``numerics``, where ``place`` ranks numeric sensors by completeness."""
    return f"""
        cells AS MATERIALIZED {build_sensor_unpivot_sql(readouts)},
        stats AS MATERIALIZED {build_statistics_sql("cells")},
        numerics AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY n DESC, sensor)::INT AS place FROM stats WHERE is_numeric)"""


def build_confusion_matrix_sql(threshold: str) -> str:
    """Build the aggregate expressions ``tp``, ``fp``, ``fn``, ``tn`` and ``cost`` for a threshold."""
    return f"""
        count(*) FILTER (score >= {threshold} AND label = 1) AS tp,
        count(*) FILTER (score >= {threshold} AND label = 0) AS fp,
        count(*) FILTER (score < {threshold} AND label = 1) AS fn,
        count(*) FILTER (score < {threshold} AND label = 0) AS tn,
        25 * tp + 10 * fp + 500 * fn AS cost"""


def build_cost_curves_sql(group_keys: str, scores: str = LABELLED_SCORES) -> str:
    """Build a subquery that computes the confusion matrix and cost per group at every grid threshold."""
    return f"""(
        SELECT {group_keys}, idx, threshold, {build_confusion_matrix_sql("threshold")} FROM {scores}, {THRESHOLD_GRID} GROUP BY {group_keys}, idx, threshold)"""


def build_roc_auc_sql(group_keys: str, scores: str = LABELLED_SCORES) -> str:
    """Build a subquery that computes ``n_pos``, ``n_neg`` and ``roc_auc`` per group, using the rank-sum formula."""
    return f"""(
        SELECT {group_keys}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
            (sum(mean_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
        FROM (SELECT *, {mean_rank("score", group_keys)} AS mean_rank FROM {scores})
        GROUP BY {group_keys})"""


def mean_rank(expr: str, group_keys: str) -> str:
    """Build an expression that ranks values within each group, assigning ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {group_keys}, {expr})"
    return f"rank() OVER (PARTITION BY {group_keys} ORDER BY {expr}) + ({tie_count} - 1) / 2"
