"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.features`."""

from brakesight.plans.shared_sql import (
    UNPIVOTED_ATTRIBUTES,
    ALL_READOUTS,
    CATEGORY_STATS,
    IS_LABELLED,
)

HISTORY_FEATURES_SQL = f"""
WITH pooled AS MATERIALIZED (
    SELECT dataset, readout_id, truck_id, read_at,
        list_transform(list_value(*COLUMNS('^s[0-9]{{3}}$')), lambda x: if(isfinite(x), x, NULL)) AS cells,
        row_number() OVER (ORDER BY read_at, dataset = 'present', readout_id) AS place
    FROM {ALL_READOUTS}
), pasts AS (
    SELECT own.place, count(other.place) AS n_earlier, max(other.place) AS last_place
    FROM pooled AS own LEFT JOIN pooled AS other ON other.truck_id = own.truck_id AND other.read_at < own.read_at
    GROUP BY own.place
), repairs AS (
    SELECT place, count(invoice_id) AS n_invoices, count(*) FILTER (work_kind = 'breakdown') AS n_breakdowns,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS past_cost
    FROM pooled LEFT JOIN (SELECT DISTINCT * FROM repair_invoices) AS invoice
        ON invoice.truck_id = pooled.truck_id AND repaired_at < read_at AND booked_at < read_at
    GROUP BY place)
SELECT own.dataset, own.readout_id, own.truck_id, n_earlier,
    (epoch_us(own.read_at) - epoch_us(last.read_at)) // 1000000 AS gap_seconds,
    list_transform(last.cells, lambda x, number: own.cells[number] - x) AS changes, n_invoices, n_breakdowns, past_cost
FROM pooled AS own JOIN pasts USING (place) JOIN repairs USING (place)
    LEFT JOIN pooled AS last ON last.place = last_place
"""

CATEGORY_ENCODING_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT truck_id, attribute, value, (truck_id % 5 + 5) % 5 AS fold,
        count(*) OVER (PARTITION BY attribute, value) / (SELECT count(*) FROM trucks) AS frequency
    FROM {UNPIVOTED_ATTRIBUTES} WHERE attribute IN (SELECT attribute FROM {CATEGORY_STATS})
), outcomes AS (
    SELECT attribute, value, fold, count(*) AS n, count(*) FILTER (class = 'pos') AS n_pos
    FROM cells JOIN readouts_previous USING (truck_id) WHERE {IS_LABELLED} GROUP BY ALL)
SELECT truck_id, cells.attribute, frequency, coalesce(sum(n), 0)::BIGINT AS n_readouts,
    sum(n_pos) / sum(n) AS fault_rate
FROM cells LEFT JOIN outcomes AS other
    ON other.attribute = cells.attribute AND other.value IS NOT DISTINCT FROM cells.value AND other.fold != cells.fold
GROUP BY ALL
"""
