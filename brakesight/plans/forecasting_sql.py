"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.forecasting`."""

from brakesight.plans.shared_sql import (
    LABELLED_SCORES,
    build_cost_curves_sql,
    build_confusion_matrix_sql,
)

_INVOICES = """(
    SELECT DISTINCT invoice_id, truck_id, depot_id, year(repaired_at)::INT AS year, amount
    FROM repair_invoices WHERE amount IS NOT NULL AND year(repaired_at) BETWEEN 2022 AND 2025)"""


def _format_cost_label(dollars: str) -> str:
    return f"'$' || trunc(round({dollars}, 6) / 1000)::HUGEINT || 'k'"


def _is_error_decreasing(rate: str) -> str:
    """Build a predicate for whether the squared error is decreasing at ``rate``, given each rate's optimal scale factor."""
    exp_term = f"exp({rate} * x)"
    return f"sum(x * y * {exp_term}) / sum(y * {exp_term}) > sum(x * {exp_term} ^ 2) / sum({exp_term} ^ 2)"


def _build_trend_ctes(group_key: str) -> str:
    """Build recursive CTEs for ``yearly`` costs, least-squares ``fits`` and ``projected`` costs per ``group_key``."""
    return f"""
        yearly AS (
            SELECT {group_key} AS owner, year, sum(amount)::DOUBLE AS cost
            FROM {_INVOICES} WHERE {group_key} IS NOT NULL GROUP BY 1, 2),
        points AS MATERIALIZED (
            SELECT owner, year - 2017 AS x, cost AS y FROM yearly WHERE cost > 0
            QUALIFY count(*) OVER (PARTITION BY owner) >= 2),
        scan AS (
            SELECT owner, step / 50 AS b, {_is_error_decreasing("step / 50")} AS falls
            FROM points, range(-1000, 1001) AS steps (step) GROUP BY owner, step),
        brackets (owner, b, width) AS (
            SELECT owner, b, 0.02::DOUBLE FROM scan
            QUALIFY falls AND NOT lead(falls) OVER (PARTITION BY owner ORDER BY b)
            UNION ALL
            SELECT owner, if({_is_error_decreasing("(b + width / 2)")}, b + width / 2, b), width / 2
            FROM brackets JOIN points USING (owner) WHERE width > 1e-15 GROUP BY owner, b, width),
        fits AS (
            SELECT owner, b, count(*)::INT AS n_years, sum(y * exp(b * x)) / sum(exp(2 * b * x)) AS a
            FROM brackets JOIN points USING (owner) WHERE width <= 1e-15 GROUP BY owner, b
            QUALIFY row_number() OVER (
                PARTITION BY owner ORDER BY round(a * sum(y * exp(b * x)) / sum(y * y), 13) DESC, b) = 1),
        projected AS (
            SELECT owner, future.year,
                if(future.year = 2025, coalesce(cost, 0), a * exp(b * (future.year - 2017))) AS cost
            FROM owners LEFT JOIN fits USING (owner) LEFT JOIN (FROM yearly WHERE year = 2025) USING (owner),
                (VALUES (2025), (2026), (2027)) AS future (year))"""


_FLEET_TREND_CTES = f"owners AS (SELECT 0 AS owner), {_build_trend_ctes('0')}"
_DEPOT_TREND_CTES = f"owners AS (SELECT DISTINCT depot_id AS owner FROM repair_invoices), {_build_trend_ctes('depot_id')}"

FLEET_COST_FORECAST_SQL = f"""
WITH RECURSIVE {_FLEET_TREND_CTES}
SELECT *, {_format_cost_label("cost")} AS cost_label
FROM (
    SELECT 'actual' AS series, year, cost FROM yearly WHERE cost > 0
    UNION ALL SELECT 'projected', year, cost FROM projected)
"""

FLEET_SAVINGS_FORECAST_SQL = f"""
WITH RECURSIVE {_FLEET_TREND_CTES}
SELECT model_name, year, cost AS current_cost, model_cost, cost - model_cost AS savings,
    {_format_cost_label("savings")} AS savings_label
FROM projected, (SELECT model_name, min(cost) AS model_cost FROM {build_cost_curves_sql("model_name")} GROUP BY ALL)
"""

YEARLY_COST_BY_DISTRICT_SQL = f"""
WITH totals AS (
    SELECT district, year, count(*) AS n_invoices, sum(amount)::DECIMAL(22, 2) AS cost
    FROM {_INVOICES} LEFT JOIN depots USING (depot_id) GROUP BY ALL)
SELECT this.*, this.cost::DOUBLE / past.cost::DOUBLE AS growth
FROM totals AS this LEFT JOIN totals AS past
    ON this.district IS NOT DISTINCT FROM past.district AND this.year = past.year + 1 AND past.cost > 0
"""

TRUCK_COST_GROWTH_SQL = f"""
WITH points AS (
    SELECT truck_id, year - 2017 AS x, sum(amount) AS cost FROM {_INVOICES}
    WHERE truck_id IS NOT NULL GROUP BY ALL HAVING cost > 0)
SELECT truck_id, count(*)::INT AS n_years, exp(regr_slope(ln(cost), x)) AS growth,
    exp(regr_intercept(ln(cost), x) + 9 * regr_slope(ln(cost), x)) AS cost_2026
FROM points GROUP BY truck_id HAVING n_years >= 2
"""

DEPOT_TRENDS_SQL = f"""
WITH RECURSIVE {_DEPOT_TREND_CTES}
SELECT owner AS depot_id, n_years, a, exp(b) AS growth, a * exp(9 * b) AS cost_2026, a * exp(10 * b) AS cost_2027
FROM fits
"""

DEPOT_SAVINGS_SQL = f"""
WITH RECURSIVE {_DEPOT_TREND_CTES},
decisions AS (SELECT depot_id, model_name, {build_confusion_matrix_sql("0.021")} FROM {LABELLED_SCORES} GROUP BY depot_id, model_name)
SELECT depot_id, model_name, growth_pct, year, projected.cost AS current_cost,
    decisions.cost * (1 + growth_pct / 100) ^ (year - 2025) AS model_cost, current_cost - model_cost AS savings
FROM projected SEMI JOIN fits USING (owner) JOIN decisions ON depot_id = owner, (VALUES (0), (10)) AS rates (growth_pct)
"""
