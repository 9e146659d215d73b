"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.profiling`."""

from brakesight.plans.shared_sql import (
    UNPIVOTED_ATTRIBUTES,
    ALL_READOUTS,
    CARDINALITY_LEVEL,
    CATEGORY_STATS,
    IS_LABELLED,
    build_profile_ctes,
    build_sensor_unpivot_sql,
    build_statistics_sql,
)

SUMMARY_REPORT_SQL = f"""
WITH known AS (SELECT * FROM {ALL_READOUTS} WHERE {IS_LABELLED}),
stats AS MATERIALIZED {build_statistics_sql(build_sensor_unpivot_sql("known"), "dataset, sensor")},
classes AS (SELECT dataset, class, count(*) AS n FROM known GROUP BY ALL),
shapes AS (
    SELECT dataset, coalesce(max(n_rows), 0) AS total_rows, count(*) FILTER (is_numeric) AS n_numeric,
        coalesce(sum(n_missing), 0) AS gaps, (SELECT count(*) FROM classes WHERE dataset = sets.dataset) AS n_distinct
    FROM (VALUES ('previous'), ('present')) AS sets (dataset) LEFT JOIN stats USING (dataset) GROUP BY dataset)
SELECT dataset, 'shape' AS section,
    unnest(['rows', 'columns', 'numeric', 'categorical', 'missing_cells', 'missing_share']) AS item,
    unnest([total_rows, 171, n_numeric, 1, gaps, gaps / nullif(171 * total_rows, 0)]::DOUBLE[]) AS value,
    NULL::VARCHAR AS note
FROM shapes
UNION ALL SELECT dataset, 'missing', sensor, n_missing, NULL FROM stats WHERE n_missing > 0
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, sensor) <= 5
UNION ALL SELECT dataset, 'skew', sensor, skew, if(skew > 0, 'right', 'left') FROM stats WHERE is_numeric AND n >= 3
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(abs(skew), 6) DESC, sensor) <= 3
UNION ALL SELECT dataset, 'class', 'distinct', n_distinct, {CARDINALITY_LEVEL} FROM shapes
UNION ALL SELECT dataset, 'class', 'dominant', n / total_rows, class
    FROM classes JOIN shapes USING (dataset) WHERE 2 * n > total_rows
"""

MISSING_VALUES_SQL = f"""
WITH cells (table_name, column_name, is_present) AS (
    SELECT 'trucks', attribute, value IS NOT NULL FROM {UNPIVOTED_ATTRIBUTES}
    UNION ALL SELECT 'readouts_' || dataset, 'class', {IS_LABELLED} FROM {ALL_READOUTS}
    UNION ALL SELECT 'readouts_' || dataset, sensor, x IS NOT NULL FROM {build_sensor_unpivot_sql(ALL_READOUTS)})
SELECT table_name, column_name, count(*) AS n_rows, n_rows - count(*) FILTER (is_present) AS n_missing,
    100 * n_missing / n_rows AS missing_pct,
    row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS position
FROM cells GROUP BY table_name, column_name
"""

SENSOR_STATISTICS_SQL = f"""
WITH {build_profile_ctes()}
SELECT sensor, place AS position, n, mean, std, min_value, q25, median, q75, max_value, skew,
    100 * n_missing / n_rows AS missing_pct
FROM numerics
"""

HISTOGRAMS_SQL = f"""
WITH {build_profile_ctes()},
scales AS (
    SELECT sensor, min_value AS lo, max_value AS hi,
        if(lo = hi, 1, greatest(ceil(log2(n) + 1), ceil((hi - lo) * n ^ (1 / 3) / nullif(2 * (q75 - q25), 0))))::BIGINT
            AS n_bins
    FROM numerics),
binned AS (
    SELECT *, if(lo = hi, 0, least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1))::BIGINT AS bin
    FROM cells JOIN scales USING (sensor) WHERE x IS NOT NULL)
SELECT sensor, bin, n_bins, lo + bin * (hi - lo) / n_bins AS bin_start, count(*) AS n_readings FROM binned GROUP BY ALL
"""

TOP_CATEGORIES_SQL = f"""
WITH chosen AS (SELECT * FROM {CATEGORY_STATS} ORDER BY n_present DESC, attribute LIMIT 10),
counts AS (SELECT attribute, value, count(*) AS n_trucks FROM {UNPIVOTED_ATTRIBUTES} WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, row_number() OVER (PARTITION BY attribute ORDER BY n_trucks DESC, value)::INT AS position, value,
    n_trucks, 100 * n_trucks / (n_present + n_missing) AS share_pct, n_distinct,
    100 * n_missing / (n_present + n_missing) AS missing_pct
FROM counts JOIN chosen USING (attribute) QUALIFY position <= 5
"""

CATEGORY_CARDINALITY_SQL = f"""
SELECT attribute, n_distinct, {CARDINALITY_LEVEL} AS cardinality, top_share, dominant_value FROM {CATEGORY_STATS}
"""

SKEWED_SENSOR_OUTLIERS_SQL = f"""
WITH {build_profile_ctes()},
fenced AS (
    SELECT *, q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence,
        low_fence - x > 0.000001 AS is_low, x - high_fence > 0.000001 AS is_high
    FROM cells JOIN numerics USING (sensor) WHERE abs(skew) >= 0.5)
SELECT sensor, skew, low_fence, high_fence, count(*) FILTER (is_low) AS n_low, count(*) FILTER (is_high) AS n_high,
    count(DISTINCT truck_id) FILTER (is_low OR is_high) AS n_trucks
FROM fenced GROUP BY ALL
"""

PROFILE_BY_CLASS_SQL = f"""
SELECT if({IS_LABELLED}, if(class = 'pos', 'pos', 'neg'), 'unlabelled') AS class_group, sensor, count(x) AS n,
    100 * (count(*) - count(x)) / count(*) AS missing_pct, favg(x) AS mean, median(x) AS median, stddev_samp(x) AS std
FROM {build_sensor_unpivot_sql("readouts_previous")} GROUP BY ALL
"""

PROFILE_BY_DEPOT_SQL = f"""
SELECT depot_id, sensor, count(x) AS n, count(*) - count(x) AS n_missing, favg(x) AS mean,
    quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75
FROM {build_sensor_unpivot_sql(ALL_READOUTS)} GROUP BY ALL
"""

FAILURE_RATES_SQL = f"""
WITH types AS (SELECT truck_id, nullif(nullif(nullif(COLUMNS('^(maker|duty)$'), ''), 'na'), 'NA') FROM trucks)
SELECT dataset, maker, duty, count(*) AS n_readouts, count(DISTINCT truck_id) AS n_trucks,
    count(*) FILTER (class = 'pos') AS n_pos, n_pos / n_readouts AS pos_share
FROM {ALL_READOUTS} LEFT JOIN types USING (truck_id) WHERE {IS_LABELLED} GROUP BY dataset, maker, duty
"""
