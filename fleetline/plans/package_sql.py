"""Reference SQL for the package and report outputs (DuckDB dialect).

Run on 2022-01-05: packages from ds 20220102, logs from ds 20220103 hour 03,
report window 2021-12-27 00:00 to 2022-01-03 00:00, both inclusive.
"""

import datetime as dt


def local(ts: str, venture: str = "venture") -> str:
    """Stored office time to local time: whole seconds, minus the country's minutes."""
    return (
        f"(date_trunc('second', {ts}) - to_minutes(CASE {venture} WHEN 'BD' THEN 120 WHEN 'LK' THEN 150 "
        f"WHEN 'MM' THEN 90 WHEN 'NP' THEN 135 WHEN 'PK' THEN 180 END))"
    )


PACKAGES = """
pkg AS (SELECT DISTINCT * FROM package_snapshot WHERE ds = '20220102')"""

MILESTONES = PACKAGES + f""",
ms AS (
  SELECT *,
         {local('order_creation_ts')} AS created_date,
         {local('lvl2_in_success_in_sort_center_ts')} AS sort_date,
         {local('lvl1_shipped_ts')} AS shipped_date,
         {local('lvl1_delivered_updated_ts')} AS delivered_date,
         {local('lvl1_delivery_failed_updated_ts')} AS delivery_failed_updated,
         {local('lvl1_returned_to_shipper_updated_ts')} AS returned_to_shipper,
         {local('lvl1_on_the_way_back_to_shipper_ts')} AS back_to_shipper
  FROM pkg)"""

LK_NODES = ("'APR','BAT','POL','HAT','JFR','LK-LMP-KES','KMO','ANU','LK-LMP-SNT','HMB','MLT','NSA',"
            "'GAL','DAM','NPT','MON','NSI','MTL'")

CARRIER = f"""CASE
  WHEN venture <> 'LK' AND (contains(lm_3pl_name, 'DEX') OR contains(lm_3pl_name, 'MM-ShopEX')) THEN 'DEX'
  WHEN venture = 'LK' AND contains(lm_3pl_name, 'DEX') AND lm_node_name NOT IN ({LK_NODES}) THEN 'DEX'
  WHEN contains(lm_3pl_name, 'Forree') OR contains(lm_3pl_name, 'For-WH') THEN 'DEX'
  WHEN contains(lm_3pl_name, 'LMP') THEN 'LMP'
  WHEN venture = 'LK' AND contains(lm_3pl_name, 'DEX') AND lm_node_name IN ({LK_NODES}) THEN 'LMP'
  ELSE '3PL' END"""

ATTRIBUTES = """
  CASE WHEN contains(payment_type, 'COD') THEN 'COD' ELSE 'Prepaid' END AS payment_class,
  CASE WHEN contains(lvl3_destination_address_name, 'Colombo') THEN 'Colombo'
       WHEN contains(lvl3_destination_address_name, 'Kathmandu') THEN 'Kathmandu'
       WHEN contains(lvl3_destination_address_name, 'Lalitpur') THEN 'Lalitpur'
       WHEN contains(lvl3_destination_address_name, 'Landikotal') THEN 'Landikotal'
       ELSE split_part(lvl3_destination_address_name, '-', 1) END AS destination_city,
  CASE WHEN contains(seller_name, 'Sourceco') OR contains(seller_name, 'SourceCo') OR contains(seller_name, 'DFresh')
            OR contains(seller_name, 'Laughs Supermarket') THEN 'DFresh/Sourceco' ELSE 'Normal' END AS seller_type,
  CASE WHEN origin_type = 'Crossborder' THEN 'Crossborder' ELSE shipping_type END AS shipping_category,
  replace(courier_name, ',', '-') AS courier_clean,
  CASE WHEN lvl1_current_status = 'delivered' THEN 1 ELSE 0 END AS delivered_packages"""

CLOSURES = f"""
cur_log AS (SELECT * FROM status_log WHERE ds = '20220103' AND hh = '03'),
fc AS (
  SELECT unit_code,
         min(CASE WHEN action = 'package_closed' THEN {local('create_at')}
                  WHEN action IN ('package_scrapped', 'package_damaged', 'package_lost')
                       AND {local('create_at')} >= TIMESTAMP '2021-04-01 00:00:00' THEN {local('create_at')} END)
           AS closed_updated,
         min(CASE WHEN action = 'package_cancelled' THEN {local('create_at')} END) AS cancelled_updated
  FROM cur_log
  WHERE action IN ('package_closed', 'package_cancelled', 'package_scrapped', 'package_damaged', 'package_lost')
  GROUP BY unit_code),
fcl AS (
  SELECT package_id,
         min(CASE WHEN status = 'package_closed' THEN {local('created_at')} END) AS closed_updated,
         min(CASE WHEN status = 'package_cancelled' THEN {local('created_at')} END) AS cancelled_updated
  FROM legacy_status_log
  WHERE ds = '20220103' AND hh = '03' AND status IN ('package_closed', 'package_cancelled')
  GROUP BY package_id)"""

SETTLED = MILESTONES + "," + CLOSURES + """,
ct AS (
  SELECT ms.*, fc.closed_updated AS closed_current, fc.cancelled_updated AS cancelled_current,
         fcl.closed_updated AS closed_legacy, fcl.cancelled_updated AS cancelled_legacy,
         coalesce(fc.closed_updated, fcl.closed_updated) AS closing_time,
         coalesce(fc.cancelled_updated, fcl.cancelled_updated) AS cancelling_time
  FROM ms LEFT JOIN fc ON fc.unit_code = ms.package_id LEFT JOIN fcl ON fcl.package_id = ms.package_id),
tt AS (
  SELECT ct.*,
    CASE WHEN lvl1_current_status = 'delivered' THEN 1
         WHEN lvl1_current_status = 'package_cancelled' THEN 2
         WHEN lvl1_current_status = 'delivery_failed' THEN 3
         WHEN lvl1_current_status IN ('package_closed','package_scrapped','package_damaged','package_lost')
              AND delivered_date < closing_time THEN 4
         WHEN lvl1_current_status IN ('package_closed','package_scrapped','package_damaged','package_lost')
              AND delivery_failed_updated < closing_time THEN 5
         WHEN lvl1_current_status IN ('package_closed','package_scrapped','package_damaged','package_lost') THEN 6
         WHEN coalesce(delivery_failed_updated, back_to_shipper, returned_to_shipper) < TIMESTAMP '2022-01-01 00:00:00' THEN 7
         ELSE 8 END AS rule_no
  FROM ct),
term AS (
  SELECT tt.*, """ + ATTRIBUTES + """,
    CASE rule_no WHEN 1 THEN delivered_date WHEN 2 THEN cancelling_time WHEN 3 THEN delivery_failed_updated
                 WHEN 4 THEN delivered_date WHEN 5 THEN delivery_failed_updated WHEN 6 THEN closing_time
                 WHEN 7 THEN delivery_failed_updated
                 ELSE coalesce(delivery_failed_updated, back_to_shipper, returned_to_shipper) END AS terminal_status
  FROM tt)"""

REPORT = SETTLED + f""",
report AS (
  SELECT venture, courier_clean AS courier_name, current_lm_node_name, shipping_type, shipping_category,
         fulfillment_type, origin_type, fm_3pl_name AS fmsp, {CARRIER} AS lmsp, lvl1_current_status,
         tracking_number, package_id, terminal_status, destination_city, created_date AS order_created_at,
         shipped_date, delivered_date AS delivered_updated, delivery_failed_updated, seller_type,
         delivered_packages, payment_class, rule_no, closed_current, closed_legacy
  FROM term
  WHERE is_pre_apollo = 0
    AND lower(lvl1_current_status) IN ('delivered','delivery_failed','returned_to_shipper','on_the_way_back_to_shipper',
                                       'package_closed','package_scrapped','package_damaged','package_lost')
    AND package_type = 'Sales_order' AND seller_type = 'Normal'
    AND terminal_status BETWEEN TIMESTAMP '2021-12-27 00:00:00' AND TIMESTAMP '2022-01-03 00:00:00')"""

ITEM_ROLLUP = """
items AS (SELECT DISTINCT item_id, package_number, business_area FROM package_items WHERE ds = '20220102'),
rollup AS (
  SELECT package_number, max(CASE WHEN business_area = 'Crossborder' THEN 1 ELSE 0 END) AS crossborder,
         count(package_number) AS items
  FROM items GROUP BY package_number)"""

REPORT_COLUMNS = ("venture, courier_name, current_lm_node_name, shipping_type, shipping_category, fulfillment_type, "
                  "origin_type, fmsp, lmsp, lvl1_current_status, tracking_number, package_id, terminal_status, "
                  "destination_city, order_created_at, shipped_date, delivered_updated, delivery_failed_updated, "
                  "seller_type, delivered_packages")

EVENTS = """
ev AS (SELECT DISTINCT * FROM status_log WHERE ds = '20220103' AND hh = '03')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


QUERIES: dict[str, str] = {}

QUERIES["package_local_milestones"] = _with(MILESTONES) + """
SELECT package_id, venture, created_date, sort_date, shipped_date, delivered_date, delivery_failed_updated,
       returned_to_shipper, back_to_shipper FROM ms"""

QUERIES["package_carrier_class"] = _with(PACKAGES) + f"""
SELECT package_id, venture, lm_3pl_name, lm_node_name, {CARRIER} AS lmsp FROM pkg"""

QUERIES["package_report_attributes"] = _with(PACKAGES) + f"""
SELECT package_id, payment_class, destination_city, seller_type, shipping_category, courier_clean AS courier_name,
       delivered_packages FROM (SELECT package_id, {ATTRIBUTES} FROM pkg)"""

QUERIES["package_item_rollup"] = _with(ITEM_ROLLUP) + "\nSELECT package_number, crossborder, items FROM rollup"

QUERIES["first_closure"] = _with(CLOSURES) + "\nSELECT unit_code, closed_updated, cancelled_updated FROM fc"

QUERIES["first_closure_legacy"] = _with(CLOSURES) + "\nSELECT package_id, closed_updated, cancelled_updated FROM fcl"

QUERIES["package_closure_times"] = _with(SETTLED) + """
SELECT package_id, closed_current, cancelled_current, closed_legacy, cancelled_legacy, closing_time, cancelling_time
FROM ct"""

QUERIES["package_terminal_time"] = _with(SETTLED) + """
SELECT package_id, lvl1_current_status, terminal_status, rule_no FROM term"""

QUERIES["weekly_terminal_report"] = _with(REPORT) + f"\nSELECT {REPORT_COLUMNS} FROM report"

QUERIES["weekly_success_rate"] = _with(REPORT) + """
SELECT venture, lmsp, count(*) AS packages, CAST(sum(delivered_packages) AS BIGINT) AS delivered,
       sum(delivered_packages) / count(*) AS success_rate
FROM report GROUP BY venture, lmsp"""

QUERIES["cod_success_rate"] = _with(REPORT) + """
SELECT venture, payment_class, count(*) AS packages, CAST(sum(delivered_packages) AS BIGINT) AS delivered,
       sum(delivered_packages) / count(*) AS success_rate
FROM report GROUP BY venture, payment_class"""

QUERIES["daily_terminal_counts"] = _with(REPORT) + """
SELECT venture, CAST(terminal_status AS DATE) AS terminal_day, lvl1_current_status, count(*) AS packages
FROM report GROUP BY ALL"""

QUERIES["terminal_rule_mix"] = _with(REPORT) + """
SELECT venture, CAST(rule_no AS INTEGER) AS rule_no,
       CASE WHEN closed_current IS NOT NULL THEN 'current' WHEN closed_legacy IS NOT NULL THEN 'legacy'
            ELSE 'none' END AS closing_source,
       count(*) AS packages
FROM report GROUP BY ALL"""

QUERIES["node_failure_top10"] = _with(REPORT) + """
SELECT CAST(row_number() OVER (ORDER BY failed DESC, node) AS INTEGER) AS top_rank, node, failed
FROM (SELECT current_lm_node_name AS node, count(*) AS failed FROM report
      WHERE lvl1_current_status = 'delivery_failed' AND current_lm_node_name IS NOT NULL GROUP BY 1)
ORDER BY failed DESC, node LIMIT 10"""

QUERIES["unsettled_packages"] = _with(SETTLED) + """
SELECT package_id, venture, lvl1_current_status, CAST(rule_no AS INTEGER) AS rule_no
FROM term
WHERE is_pre_apollo = 0
  AND lower(lvl1_current_status) IN ('delivered','delivery_failed','returned_to_shipper','on_the_way_back_to_shipper',
                                     'package_closed','package_scrapped','package_damaged','package_lost')
  AND package_type = 'Sales_order' AND seller_type = 'Normal' AND terminal_status IS NULL"""

QUERIES["closure_source_audit"] = _with(SETTLED) + """
SELECT venture,
       CAST(sum(CASE WHEN closed_current IS NOT NULL AND closed_legacy IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS current_only,
       CAST(sum(CASE WHEN closed_current IS NULL AND closed_legacy IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS legacy_only,
       CAST(sum(CASE WHEN closed_current <= closed_legacy THEN 1 ELSE 0 END) AS BIGINT) AS both_current_not_later,
       CAST(sum(CASE WHEN closed_legacy < closed_current THEN 1 ELSE 0 END) AS BIGINT) AS both_legacy_earlier
FROM ct WHERE closed_current IS NOT NULL OR closed_legacy IS NOT NULL GROUP BY venture"""


def _log_checks(table: str, key: str, text: str, ts: str) -> str:
    return f"""
SELECT '{table}' AS source_table, 'repeated_row' AS check_name,
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS row_count
UNION ALL
SELECT '{table}', 'copied_event', CAST(count(*) AS BIGINT) FROM (
  SELECT {key} FROM {table} GROUP BY {key} HAVING count(DISTINCT (ds, hh)) > 1)
UNION ALL
SELECT '{table}', 'unknown_venture', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table} WHERE ds = '20220103' AND hh = '03')
  WHERE NOT coalesce(venture IN ('BD','LK','MM','NP','PK'), false)
UNION ALL
SELECT '{table}', 'untidy_text', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table} WHERE ds = '20220103' AND hh = '03')
  WHERE {text} <> lower(trim({text}))
UNION ALL
SELECT '{table}', 'before_2021_04_01', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table} WHERE ds = '20220103' AND hh = '03')
  WHERE {ts} < TIMESTAMP '2021-04-01 00:00:00'"""

QUERIES["planning_input_validation"] = """
WITH fc AS (SELECT date, hour, warehouse,
                   CASE WHEN isnan(forecasted_orders) THEN NULL ELSE forecasted_orders END AS forecasted_orders
            FROM hourly_forecast),
rows AS (SELECT DISTINCT * FROM fc),
pr AS (SELECT warehouse, city, CASE WHEN isnan(potenial_utilization) THEN NULL ELSE potenial_utilization END AS pu
       FROM rider_productivity),
prows AS (SELECT DISTINCT * FROM pr),
ndays AS (SELECT count(DISTINCT date) AS n FROM fc),
out AS (
  SELECT 'hourly_forecast' AS source_table, 'repeated_row' AS check_name, warehouse, count(*) - count(DISTINCT (date, hour, forecasted_orders)) AS row_count
    FROM fc GROUP BY warehouse
  UNION ALL SELECT 'hourly_forecast', 'missing_orders', warehouse, count(*) FROM rows WHERE forecasted_orders IS NULL GROUP BY warehouse
  UNION ALL SELECT 'hourly_forecast', 'missing_hour', warehouse, 24 * (SELECT n FROM ndays) - count(DISTINCT (date, hour))
    FROM rows WHERE hour BETWEEN 0 AND 23 GROUP BY warehouse
  UNION ALL SELECT 'hourly_forecast', 'no_productivity_row', warehouse, count(*) FROM rows
    WHERE warehouse NOT IN (SELECT warehouse FROM prows) GROUP BY warehouse
  UNION ALL SELECT 'hourly_forecast', 'null_productivity', r.warehouse, count(DISTINCT (r.date, r.hour, r.forecasted_orders))
    FROM rows r JOIN prows p ON p.warehouse = r.warehouse WHERE p.pu IS NULL GROUP BY r.warehouse
  UNION ALL SELECT 'hourly_forecast', 'zero_productivity_with_orders', r.warehouse, count(DISTINCT (r.date, r.hour, r.forecasted_orders))
    FROM rows r JOIN prows p ON p.warehouse = r.warehouse WHERE p.pu = 0 AND r.forecasted_orders > 0 GROUP BY r.warehouse
  UNION ALL SELECT 'rider_productivity', 'repeated_row', warehouse, count(*) - count(DISTINCT (city, pu)) FROM pr GROUP BY warehouse
  UNION ALL SELECT 'rider_productivity', 'conflicting_rows', warehouse, count(*) FROM prows GROUP BY warehouse HAVING count(*) > 1)
SELECT source_table, check_name, warehouse, CAST(row_count AS BIGINT) AS row_count FROM out WHERE row_count > 0"""

# The stream's final state equals the batch result.
QUERIES["streaming_first_closure"] = QUERIES["first_closure"]

QUERIES["streaming_hourly_action_counts"] = """
SELECT date_trunc('hour', create_at) AS window_start, action, count(DISTINCT event_id) AS events
FROM status_log WHERE ds = '20220103' AND hh = '03' GROUP BY ALL"""

LATEST = """
latest AS (
  SELECT DISTINCT p.* FROM package_snapshot p
  JOIN (SELECT package_id, max(ds) AS ds FROM package_snapshot GROUP BY package_id) m
    ON m.package_id = p.package_id AND m.ds = p.ds)"""

QUERIES["package_state_upsert"] = _with(LATEST) + "\nSELECT * FROM latest"

QUERIES["streaming_package_upsert"] = _with(LATEST) + """
SELECT package_id, venture, lvl1_current_status, lvl1_delivered_updated_ts, ds FROM latest"""

QUERIES["terminal_report_history_upsert"] = _with(REPORT) + """
SELECT DATE '2021-12-27' AS week_start, package_id, lmsp, terminal_status, delivered_packages, venture FROM report"""


def _subquery(*ctes: str, columns: str = "*") -> str:
    return f"({_with(*ctes)} SELECT {columns} FROM report)"


def _week_report(monday: dt.date, known: dt.date | None = None) -> str:
    """The report of the week from ``monday``, as the partitions of the week from ``known`` show it."""
    known = known or monday
    end, sunday, log = monday + dt.timedelta(days=7), known + dt.timedelta(days=6), known + dt.timedelta(days=7)
    report = REPORT
    for old, new in {
        "FROM package_snapshot": "FROM package_snapshot_weekly", "FROM status_log": "FROM status_log_weekly",
        "FROM legacy_status_log": "FROM legacy_status_log_weekly", "'20220102'": f"'{sunday:%Y%m%d}'",
        "'20220103'": f"'{log:%Y%m%d}'",
        "BETWEEN TIMESTAMP '2021-12-27 00:00:00' AND TIMESTAMP '2022-01-03 00:00:00'":
            f"BETWEEN TIMESTAMP '{monday} 00:00:00' AND TIMESTAMP '{end} 00:00:00'",
    }.items():
        assert old in report
        report = report.replace(old, new)
    return _subquery(report, columns=f"DATE '{monday}' AS week_start, *")


_MONDAYS = [dt.date(2021, 11, 22) + dt.timedelta(weeks=n) for n in range(6)]

QUERIES["terminal_report_restatement"] = f"""
WITH p AS ({' UNION ALL '.join('SELECT * FROM ' + _week_report(w) for w in _MONDAYS)}),
r AS ({' UNION ALL '.join('SELECT * FROM ' + _week_report(w, _MONDAYS[-1]) for w in _MONDAYS)})
SELECT week_start, package_id,
       CASE WHEN p.tracking_number IS NULL THEN 'missed' WHEN r.tracking_number IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       p.terminal_status AS published_time, r.terminal_status AS restated_time,
       p.delivered_packages AS published_delivered, r.delivered_packages AS restated_delivered
FROM p FULL JOIN r USING (week_start, package_id)
WHERE p.terminal_status IS DISTINCT FROM r.terminal_status OR p.delivered_packages IS DISTINCT FROM r.delivered_packages"""

QUERIES["carrier_lead_time_by_week"] = f"""
SELECT week_start, lmsp, count(*) AS packages, avg(seconds) / 3600 AS mean_hours, median(seconds) / 3600 AS median_hours
FROM (SELECT week_start, lmsp, epoch(terminal_status - order_created_at) AS seconds
      FROM ({' UNION ALL '.join('SELECT * FROM ' + _week_report(w) for w in _MONDAYS)}) WHERE order_created_at IS NOT NULL)
GROUP BY week_start, lmsp"""

# Without partner nodes, and with returns settled by the later rule from 2021-12-27 on.
_PROPOSED = (REPORT.replace(f"lm_node_name NOT IN ({LK_NODES})", "lm_node_name IS NOT NULL")
             .replace(f"lm_node_name IN ({LK_NODES})", "FALSE")
             .replace("< TIMESTAMP '2022-01-01 00:00:00'", "< TIMESTAMP '2021-12-27 00:00:00'"))

QUERIES["report_rule_change_impact"] = f"""
SELECT package_id, CASE WHEN b.lmsp IS NULL THEN 'added' WHEN a.lmsp IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.lmsp AS lmsp_before, a.lmsp AS lmsp_after, b.terminal_status AS terminal_before, a.terminal_status AS terminal_after
FROM {_subquery(REPORT)} b FULL JOIN {_subquery(_PROPOSED)} a USING (package_id)
WHERE b.lmsp IS DISTINCT FROM a.lmsp OR b.terminal_status IS DISTINCT FROM a.terminal_status"""
