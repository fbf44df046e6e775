"""Reference SQL for the capacity plan outputs (DuckDB dialect).

The plan is checked by exhaustive search: every integer vector within the
bounds is enumerated, the feasible ones kept, and the cheapest taken with the
lexicographic tie-break.  The default template is 6-13, 10-17, 14-21.
"""

FORECAST = """
fc AS (
  SELECT date, hour, warehouse,
         CASE WHEN isnan(forecasted_orders) THEN NULL ELSE forecasted_orders END AS forecasted_orders
  FROM hourly_forecast)"""

PRODUCTIVITY = """
prod AS (
  SELECT DISTINCT warehouse,
         CASE WHEN isnan(potenial_utilization) THEN NULL ELSE potenial_utilization END AS pu
  FROM rider_productivity)"""

ZERO_FILLED = FORECAST + """,
slots AS (SELECT DISTINCT warehouse, date, hour, forecasted_orders FROM fc),
grid AS (
  SELECT s.warehouse, d.date, CAST(h.range AS INTEGER) AS hour
  FROM (SELECT DISTINCT warehouse FROM fc) s
  CROSS JOIN (SELECT DISTINCT date FROM fc) d
  CROSS JOIN range(24) h),
zf AS (
  SELECT g.warehouse, g.date, g.hour,
         CASE WHEN sl.warehouse IS NULL THEN 0.0 ELSE sl.forecasted_orders END AS forecasted_orders,
         sl.warehouse IS NULL AS filled
  FROM grid g LEFT JOIN slots sl
    ON sl.warehouse = g.warehouse AND sl.date = g.date AND sl.hour = g.hour)"""


def required(buffer: float = 1.0) -> str:
    return ZERO_FILLED + "," + PRODUCTIVITY + f""",
rr AS (
  SELECT z.warehouse, z.date, z.hour, z.forecasted_orders, p.pu AS potential_utilization,
         CAST(ceil((z.forecasted_orders / p.pu) / CAST({buffer!r} AS DOUBLE)) AS BIGINT) AS riders
  FROM zf z JOIN prod p ON p.warehouse = z.warehouse
  WHERE z.forecasted_orders IS NOT NULL AND p.pu IS NOT NULL
    AND NOT (z.forecasted_orders = 0 AND p.pu = 0))"""


# The default template, hours inclusive.
OVERLAP_SHIFTS = [(0, 6, 13), (1, 10, 17), (2, 14, 21)]


def needs(shifts=OVERLAP_SHIFTS) -> str:
    cols = []
    for n, s, e in shifts:
        cols.append(f"CAST(SUM(CASE WHEN hour BETWEEN {s} AND {e} THEN riders ELSE 0 END) AS BIGINT) AS d{n}")
        cols.append(f"CAST(MAX(CASE WHEN hour BETWEEN {s} AND {e} THEN riders ELSE 0 END) AS BIGINT) AS u{n}")
    return f"""
g AS (SELECT warehouse, date, {', '.join(cols)} FROM rr GROUP BY warehouse, date)"""


def _overlap(a, b) -> int:
    return max(0, min(a[2], b[2]) - max(a[1], b[1]) + 1)


def search(shifts=OVERLAP_SHIFTS) -> str:
    """Every feasible vector within the bounds, with its objective."""
    steps = []
    prev = "g"
    for n, _, _ in shifts:
        steps.append(f"e{n} AS (SELECT *, CAST(unnest(range(u{n} + 1)) AS BIGINT) AS x{n} FROM {prev})")
        prev = f"e{n}"
    cons = []
    for i in shifts:
        terms = " + ".join(f"{_overlap(i, j)} * x{j[0]}" for j in shifts if _overlap(i, j))
        cons.append(f"{terms} >= d{i[0]}")
    weights = {j[0]: sum(_overlap(i, j) for i in shifts) for j in shifts}
    cost = " + ".join(f"{weights[n]} * x{n}" for n, _, _ in shifts)
    xs = ", ".join(f"x{n}" for n, _, _ in shifts)
    return ",\n".join(steps) + f""",
feasible AS (SELECT warehouse, date, {xs}, {cost} AS cost FROM {prev} WHERE {' AND '.join(cons)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY warehouse, date ORDER BY cost, {xs}) AS rn,
         min(cost) OVER (PARTITION BY warehouse, date) AS best_cost
  FROM feasible),
best AS (SELECT warehouse, date, {xs}, cost FROM ranked WHERE rn = 1)"""


def plan_long(shifts=OVERLAP_SHIFTS) -> str:
    parts = " UNION ALL ".join(
        f"SELECT warehouse, date, {n} AS shift_no, 'capacity_shift_{s}_{e}' AS shift_label, x{n} AS riders FROM best"
        for n, s, e in shifts
    )
    return f"plan AS ({parts})"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


QUERIES: dict[str, str] = {}

QUERIES["forecast_load"] = _with(FORECAST) + "\nSELECT date, hour, warehouse, forecasted_orders FROM fc"

QUERIES["productivity_load"] = """
SELECT warehouse, city,
       CASE WHEN isnan(potenial_utilization) THEN NULL ELSE potenial_utilization END AS potential_utilization
FROM rider_productivity"""

QUERIES["shift_table"] = """
WITH p AS (SELECT template_id, shift_no, string_split(hours, ',') AS parts FROM shift_templates),
q AS (
  SELECT template_id, shift_no, parts,
         len(parts) = 2 AND regexp_full_match(trim(parts[1]), '[0-9]+')
           AND regexp_full_match(trim(parts[2]), '[0-9]+') AS parsed
  FROM p),
r AS (
  SELECT template_id, shift_no, parsed,
         CASE WHEN parsed THEN TRY_CAST(trim(parts[1]) AS BIGINT) END AS s,
         CASE WHEN parsed THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS e
  FROM q),
x AS (
  SELECT r.*,
         CASE WHEN NOT parsed THEN 'unparsable'
              WHEN NOT (coalesce(s BETWEEN 0 AND 23, false) AND coalesce(e BETWEEN 0 AND 23, false)) THEN 'out_of_range'
              WHEN s > e THEN 'overnight'
              WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.template_id = r.template_id AND r2.s = r.s
                           AND r2.e = r.e AND r2.shift_no < r.shift_no) THEN 'repeated'
         END AS problem
  FROM r)
SELECT template_id, shift_no, TRY_CAST(s AS INTEGER) AS start_hour, TRY_CAST(e AS INTEGER) AS end_hour,
       CASE WHEN parsed THEN 'capacity_shift_' || s || '_' || e END AS shift_label, problem,
       bool_and(problem IS NULL) OVER (PARTITION BY template_id) AS template_ok
FROM x"""

QUERIES["zero_filled_forecast"] = _with(ZERO_FILLED) + "\nSELECT warehouse, date, hour, forecasted_orders, filled FROM zf"

QUERIES["required_riders"] = _with(required()) + """
SELECT warehouse, date, hour, forecasted_orders, potential_utilization, riders FROM rr"""

QUERIES["planning_grid"] = _with(required()) + """
SELECT w.warehouse, d.date,
       CAST(count(rr.hour) AS INTEGER) AS demand_hours,
       CAST(coalesce(sum(rr.riders), 0) AS BIGINT) AS rider_hours
FROM (SELECT DISTINCT warehouse FROM rr) w
CROSS JOIN (SELECT DISTINCT date FROM rr) d
LEFT JOIN rr ON rr.warehouse = w.warehouse AND rr.date = d.date
GROUP BY w.warehouse, d.date"""

QUERIES["peak_hour_demand"] = _with(required()) + """
SELECT warehouse, date, max(riders) AS peak_riders,
       CAST(arg_min(hour, [-riders, hour]) AS INTEGER) AS peak_hour,
       CAST(sum(riders) AS BIGINT) AS rider_hours, sum(forecasted_orders) AS orders
FROM rr GROUP BY warehouse, date"""

QUERIES["hourly_need_profile"] = _with(required()) + """
SELECT warehouse, hour, count(*) AS days, avg(CAST(riders AS DOUBLE)) AS avg_riders, max(riders) AS max_riders,
       avg(CASE WHEN dayofweek(date) IN (0, 6) THEN CAST(riders AS DOUBLE) END) AS weekend_avg_riders
FROM rr GROUP BY warehouse, hour"""

QUERIES["shift_hour_membership"] = _with(required()) + """
SELECT rr.warehouse, rr.date, rr.hour, s.shift_no, rr.riders
FROM rr JOIN (VALUES (0, 6, 13), (1, 10, 17), (2, 14, 21)) s(shift_no, start_hour, end_hour)
  ON rr.hour BETWEEN s.start_hour AND s.end_hour"""

QUERIES["shift_overlap_matrix"] = "WITH st AS (" + QUERIES["shift_table"] + """),
v AS (SELECT template_id, shift_no, start_hour, end_hour FROM st WHERE template_ok)
SELECT a.template_id, a.shift_no AS shift_i, b.shift_no AS shift_j,
       CAST(least(a.end_hour, b.end_hour) - greatest(a.start_hour, b.start_hour) + 1 AS INTEGER) AS overlap_hours
FROM v a JOIN v b ON a.template_id = b.template_id
WHERE least(a.end_hour, b.end_hour) - greatest(a.start_hour, b.start_hour) + 1 > 0"""

QUERIES["shift_requirements"] = _with(required(), needs()) + "\n" + " UNION ALL ".join(
    f"SELECT warehouse, date, {n} AS shift_no, d{n} AS need_rider_hours, u{n} AS peak_riders FROM g"
    for n, _, _ in OVERLAP_SHIFTS
)

QUERIES["capacity_plan"] = _with(required(), needs(), search(), plan_long()) + """
SELECT warehouse, date, shift_no, shift_label, riders FROM plan"""

QUERIES["capacity_plan_summary_wide"] = _with(required(), needs(), search()) + """
SELECT warehouse, date, x0 AS capacity_shift_6_13, x1 AS capacity_shift_10_17, x2 AS capacity_shift_14_21 FROM best"""

QUERIES["capacity_plan_details"] = _with(required(), needs(), search()) + """
SELECT rr.warehouse, rr.date, rr.hour, rr.forecasted_orders, rr.riders,
       CASE WHEN rr.hour BETWEEN 6 AND 13 THEN b.x0 END AS capacity_shift_6_13,
       CASE WHEN rr.hour BETWEEN 10 AND 17 THEN b.x1 END AS capacity_shift_10_17,
       CASE WHEN rr.hour BETWEEN 14 AND 21 THEN b.x2 END AS capacity_shift_14_21
FROM rr JOIN best b ON b.warehouse = rr.warehouse AND b.date = rr.date"""

QUERIES["plan_tied_optima"] = _with(required(), needs(), search()) + """
SELECT warehouse, date, count(*) AS optimal_plans, min(cost) AS objective
FROM ranked WHERE cost = best_cost GROUP BY warehouse, date HAVING count(*) >= 2"""

QUERIES["plan_shift_coverage"] = _with(required(), needs(), search()) + """
SELECT warehouse, date, shift_no, need, supplied AS supplied_rider_hours, need AS need_rider_hours,
       supplied - need AS slack
FROM (
  SELECT warehouse, date, 0 AS shift_no, d0 AS need, 8 * x0 + 4 * x1 AS supplied FROM best JOIN g USING (warehouse, date)
  UNION ALL
  SELECT warehouse, date, 1, d1, 4 * x0 + 8 * x1 + 4 * x2 FROM best JOIN g USING (warehouse, date)
  UNION ALL
  SELECT warehouse, date, 2, d2, 4 * x1 + 8 * x2 FROM best JOIN g USING (warehouse, date))"""
QUERIES["plan_shift_coverage"] = QUERIES["plan_shift_coverage"].replace(
    "SELECT warehouse, date, shift_no, need, supplied AS supplied_rider_hours, need AS need_rider_hours,",
    "SELECT warehouse, date, shift_no, CAST(need AS BIGINT) AS need_rider_hours, "
    "CAST(supplied AS BIGINT) AS supplied_rider_hours,",
).replace("       supplied - need AS slack", "       CAST(supplied - need AS BIGINT) AS slack")

QUERIES["plan_hourly_shortfall"] = _with(required(), needs(), search()) + """
SELECT rr.warehouse, rr.date, rr.hour, rr.riders AS required,
       CAST((CASE WHEN rr.hour BETWEEN 6 AND 13 THEN b.x0 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 10 AND 17 THEN b.x1 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 14 AND 21 THEN b.x2 ELSE 0 END) AS BIGINT) AS supplied,
       CAST(rr.riders - ((CASE WHEN rr.hour BETWEEN 6 AND 13 THEN b.x0 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 10 AND 17 THEN b.x1 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 14 AND 21 THEN b.x2 ELSE 0 END)) AS BIGINT) AS shortfall
FROM rr JOIN best b ON b.warehouse = rr.warehouse AND b.date = rr.date
WHERE rr.riders > (CASE WHEN rr.hour BETWEEN 6 AND 13 THEN b.x0 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 10 AND 17 THEN b.x1 ELSE 0 END)
          + (CASE WHEN rr.hour BETWEEN 14 AND 21 THEN b.x2 ELSE 0 END)"""

QUERIES["city_rider_plan"] = _with(required(), needs(), search(), plan_long()) + """,
cities AS (SELECT DISTINCT warehouse, lower(trim(city)) AS city FROM rider_productivity)
SELECT c.city, p.date, p.shift_no, min(p.shift_label) AS shift_label, count(*) AS warehouses,
       CAST(sum(p.riders) AS BIGINT) AS riders
FROM plan p JOIN cities c ON c.warehouse = p.warehouse
GROUP BY c.city, p.date, p.shift_no"""

EVEN_SHIFTS = [(0, 0, 7), (1, 8, 15), (2, 16, 23)]
QUERIES["plan_buffer_sensitivity"] = " UNION ALL ".join(
    "SELECT * FROM (" + _with(required(b), needs(EVEN_SHIFTS)) + f"""
SELECT CAST({b!r} AS DOUBLE) AS buffer, warehouse, date,
       CAST(ceil(d0 / 8.0) + ceil(d1 / 8.0) + ceil(d2 / 8.0) AS BIGINT) AS total_riders,
       CAST(8 * (ceil(d0 / 8.0) + ceil(d1 / 8.0) + ceil(d2 / 8.0)) AS BIGINT) AS rider_hours
FROM g)"""
    for b in (1.0, 0.9, 0.8)
)

# A resumed run ends with exactly the plan.
QUERIES["capacity_plan_resume"] = QUERIES["capacity_plan"]

QUERIES["streaming_required_riders"] = _with(FORECAST, PRODUCTIVITY) + """
SELECT DISTINCT f.warehouse, f.date, f.hour, f.forecasted_orders,
       CAST(ceil((f.forecasted_orders / p.pu) / 1.0) AS BIGINT) AS riders
FROM fc f JOIN prod p ON p.warehouse = f.warehouse
WHERE f.forecasted_orders IS NOT NULL AND p.pu IS NOT NULL AND NOT (f.forecasted_orders = 0 AND p.pu = 0)"""

QUERIES["shift_overlap_components"] = "WITH RECURSIVE st AS (" + QUERIES["shift_table"] + """),
v AS (SELECT template_id, shift_no, start_hour, end_hour FROM st WHERE template_ok),
e AS (SELECT a.template_id, a.shift_no AS i, b.shift_no AS j FROM v a JOIN v b
      ON a.template_id = b.template_id AND least(a.end_hour, b.end_hour) >= greatest(a.start_hour, b.start_hour)),
reach(template_id, a, b) AS (
  SELECT template_id, i, j FROM e
  UNION
  SELECT r.template_id, r.a, e.j FROM reach r JOIN e ON e.template_id = r.template_id AND e.i = r.b)
SELECT template_id, a AS shift_no, CAST(min(b) AS INTEGER) AS component,
       CAST(count(DISTINCT b) AS INTEGER) AS component_size
FROM reach GROUP BY template_id, a"""

# Four chained shifts 7-11, 10-14, 13-18, 17-23: the middle two are searched
# over their whole ranges; the outer two touch no common constraint, so each
# takes the least value its constraints allow.
PEAK_FOUR = [(0, 7, 11), (1, 10, 14), (2, 13, 18), (3, 17, 23)]
QUERIES["capacity_plan_large_template"] = _with(required(), needs(PEAK_FOUR)) + """,
m AS (SELECT *, CAST(unnest(range(u1 + 1)) AS BIGINT) AS x1 FROM g),
n AS (SELECT *, CAST(unnest(range(u2 + 1)) AS BIGINT) AS x2 FROM m),
c AS (
  SELECT *,
    CAST(greatest(0, ceil((d0 - 2 * x1) / 5.0), ceil((d1 - 5 * x1 - 2 * x2) / 2.0)) AS BIGINT) AS x0,
    CAST(greatest(0, ceil((d3 - 2 * x2) / 7.0), ceil((d2 - 2 * x1 - 6 * x2) / 2.0)) AS BIGINT) AS x3
  FROM n),
feasible AS (
  SELECT warehouse, date, x0, x1, x2, x3, 7 * x0 + 9 * x1 + 10 * x2 + 9 * x3 AS cost FROM c
  WHERE x0 <= u0 AND x3 <= u3
    AND 5 * x0 + 2 * x1 >= d0 AND 2 * x0 + 5 * x1 + 2 * x2 >= d1
    AND 2 * x1 + 6 * x2 + 2 * x3 >= d2 AND 2 * x2 + 7 * x3 >= d3),
best AS (
  SELECT *, row_number() OVER (PARTITION BY warehouse, date ORDER BY cost, x0, x1, x2, x3) AS rn FROM feasible)
SELECT warehouse, date, shift_no, shift_label, riders FROM (
  SELECT warehouse, date, 0 AS shift_no, 'capacity_shift_7_11' AS shift_label, x0 AS riders FROM best WHERE rn = 1
  UNION ALL SELECT warehouse, date, 1, 'capacity_shift_10_14', x1 FROM best WHERE rn = 1
  UNION ALL SELECT warehouse, date, 2, 'capacity_shift_13_18', x2 FROM best WHERE rn = 1
  UNION ALL SELECT warehouse, date, 3, 'capacity_shift_17_23', x3 FROM best WHERE rn = 1)"""


def _hourly_needs() -> str:
    cols = ", ".join(
        f"CAST(coalesce(max(CASE WHEN hour = {h} THEN riders END), 0) AS BIGINT) AS r{h}" for h in range(24)
    )
    return f"""
hr AS (SELECT warehouse, date, {cols} FROM rr GROUP BY warehouse, date)"""


def _cover_search() -> str:
    """Least riders meeting every covered hour; some optimum stays within each shift's peak."""
    hours = []
    for h in range(24):
        covering = [f"y{n}" for n, s, e in OVERLAP_SHIFTS if s <= h <= e]
        if covering:
            hours.append(f"{' + '.join(covering)} >= r{h}")
    return f"""
k0 AS (SELECT g.*, hr.* EXCLUDE (warehouse, date), CAST(unnest(range(u0 + 1)) AS BIGINT) AS y0
       FROM g JOIN hr USING (warehouse, date)),
k1 AS (SELECT *, CAST(unnest(range(u1 + 1)) AS BIGINT) AS y1 FROM k0),
k2 AS (SELECT *, CAST(unnest(range(u2 + 1)) AS BIGINT) AS y2 FROM k1),
cover AS (SELECT warehouse, date, min(y0 + y1 + y2) AS cover_riders FROM k2
          WHERE {' AND '.join(hours)} GROUP BY warehouse, date)"""


def _short_hours() -> str:
    terms = []
    for h in range(24):
        covering = [f"b.x{n}" for n, s, e in OVERLAP_SHIFTS if s <= h <= e]
        if covering:
            terms.append(f"CASE WHEN {' + '.join(covering)} < hr.r{h} THEN 1 ELSE 0 END")
    return " + ".join(terms)


QUERIES["plan_model_comparison"] = _with(required(), needs(), search(), _hourly_needs(), _cover_search()) + f"""
SELECT b.warehouse, b.date, CAST(b.x0 + b.x1 + b.x2 AS BIGINT) AS shift_total_riders,
       CAST(c.cover_riders AS BIGINT) AS hourly_cover_riders, CAST({_short_hours()} AS INTEGER) AS short_hours
FROM best b JOIN hr ON hr.warehouse = b.warehouse AND hr.date = b.date
JOIN cover c ON c.warehouse = b.warehouse AND c.date = b.date"""


# Forecast rows that can be planned: with orders, and with productivity that isn't 0 where orders are due.
PLANNABLE = """forecasted_orders IS NOT NULL AND NOT isnan(forecasted_orders)
  AND EXISTS (SELECT 1 FROM rider_productivity p WHERE p.warehouse = hourly_forecast.warehouse
              AND p.potenial_utilization IS NOT NULL AND NOT isnan(p.potenial_utilization)
              AND NOT (p.potenial_utilization = 0 AND forecasted_orders > 0))"""

_GUARDED = required().replace("FROM hourly_forecast)", f"FROM hourly_forecast WHERE {PLANNABLE})")

QUERIES["guarded_planning_run"] = _with(_GUARDED, needs(), search(), plan_long()) + f""",
day AS (SELECT warehouse, date, CAST(sum(riders) AS BIGINT) AS riders FROM plan GROUP BY ALL),
checked AS (
  SELECT DISTINCT warehouse, date, hour, CASE WHEN isnan(forecasted_orders) THEN NULL ELSE forecasted_orders END AS orders,
         {PLANNABLE} AS kept
  FROM hourly_forecast)
SELECT warehouse, date, count(*) FILTER (kept) AS kept_rows, coalesce(sum(orders) FILTER (kept), 0) AS kept_orders,
       count(*) FILTER (NOT kept) AS set_apart_rows, coalesce(sum(orders) FILTER (NOT kept), 0) AS set_apart_orders,
       any_value(riders) AS riders
FROM checked LEFT JOIN day USING (warehouse, date) GROUP BY warehouse, date"""

_REPLANNED = "date BETWEEN DATE '2022-01-03' AND DATE '2022-01-09' AND warehouse IN (" \
             "SELECT warehouse FROM rider_productivity WHERE lower(trim(city, ' ')) = 'karachi')"
