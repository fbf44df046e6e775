"""Reference SQL (DuckDB dialect) for wage costs."""

from fleetline.plans.capacity_sql import needs, plan_long, required, search

WAGES = """
wage AS (
  SELECT lower(trim(city, ' ')) AS city, shift_hours, max(hourly_wage) AS wage
  FROM rider_wages WHERE hourly_wage > 0 AND isfinite(hourly_wage) GROUP BY 1, 2),
home AS (SELECT DISTINCT warehouse, lower(trim(city, ' ')) AS city FROM rider_productivity)"""

# The default template's shifts all last 8 hours.
RIDER_ROSTER_COST = f"""
WITH {required()},{needs()},{search()},{plan_long()},{WAGES},
paid AS (
  SELECT home.city, CAST(date_trunc('week', date) AS DATE) AS week_start, 8 * riders AS hours, wage
  FROM plan JOIN home USING (warehouse) LEFT JOIN wage ON wage.city = home.city AND shift_hours = 8)
SELECT city, week_start, CAST(sum(hours) AS BIGINT) AS rider_hours,
       CAST(sum(CASE WHEN wage IS NULL THEN hours ELSE 0 END) AS BIGINT) AS unpriced_hours,
       sum(coalesce(hours * wage, 0)) AS cost
FROM paid GROUP BY city, week_start"""

# Shifts 0-7, 8-15 and 16-23 share no hours, so each needs as many riders as its busiest hour.
DISJOINT_TEMPLATE_COST = f"""
WITH {required()},{WAGES},
shift AS (
  SELECT warehouse, date, hour // 8 AS shift, max(riders) AS peak, sum(riders) AS hours
  FROM rr GROUP BY ALL)
SELECT 'three_even' AS template_id, warehouse, sum(8 * peak * wage) AS wage_cost,
       CAST(sum(hours) AS BIGINT) AS covered_rider_hours, CAST(0 AS BIGINT) AS uncovered_rider_hours
FROM shift JOIN home USING (warehouse) LEFT JOIN wage ON wage.city = home.city AND shift_hours = 8
GROUP BY warehouse"""

QUERIES = {}
