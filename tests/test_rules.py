"""Local time, classification and terminal-time rules on hand-made packages."""

import datetime as dt

from pyspark.sql import functions as F

from fleetline.functions import rules
from fleetline.functions.localtime import to_local_time, week_anchors
from fleetline.operators import packages as pk


def test_local_time_by_country(spark):
    df = spark.createDataFrame([(v,) for v in ["BD", "LK", "MM", "NP", "PK", "XX", None]], "venture string")
    df = df.withColumn("ts", F.lit("2022-01-01 01:00:00.9").cast("timestamp_ntz"))
    got = {r.venture: r.t for r in df.select("venture", to_local_time("ts", "venture").alias("t")).collect()}
    d = dt.datetime
    assert got == {"BD": d(2021, 12, 31, 23, 0), "LK": d(2021, 12, 31, 22, 30), "MM": d(2021, 12, 31, 23, 30),
                   "NP": d(2021, 12, 31, 22, 45), "PK": d(2021, 12, 31, 22, 0), "XX": None, None: None}


def test_week_anchors():
    w = week_anchors("2022-01-05")
    assert (w.snapshot_ds, w.log_ds) == ("20220102", "20220103")
    assert w.window_start == dt.datetime(2021, 12, 27) and w.window_end == dt.datetime(2022, 1, 3)


def test_carrier_class(spark):
    cases = [("PK", "A-DEX", None, "DEX"), ("LK", "A-DEX", "CMB", "DEX"), ("LK", "Forree-DEX", "APR", "DEX"),
             ("LK", "A-DEX", "APR", "LMP"), ("BD", "B-LMP", None, "LMP"), ("LK", "A-DEX", None, "3PL"),
             ("LK", "MM-ShopEX", "CMB", "3PL"), (None, "A-DEX", "CMB", "3PL"), ("BD", None, None, "3PL")]
    df = spark.createDataFrame([c[:3] for c in cases], "v string, n string, node string")
    got = [r.c for r in df.select(rules.carrier_class("v", "n", "node").alias("c")).collect()]
    assert got == [c[3] for c in cases]


def test_city_payment_seller(spark):
    df = spark.createDataFrame(
        [("Colombo 03", None, None), ("Dhaka - North", "COD", "Sourceco A"), ("Yangon", "CARD", "SOURCECO"),
         (None, "xCODx", "Laughs Supermarket 2")], "a string, p string, s string")
    got = df.select(rules.destination_city("a").alias("c"), rules.payment_class("p").alias("p"),
                    rules.seller_class("s").alias("s")).collect()
    assert [tuple(r) for r in got] == [("Colombo", "Prepaid", "Normal"), ("Dhaka ", "COD", "DFresh/Sourceco"),
                                      ("Yangon", "Prepaid", "Normal"), (None, "COD", "DFresh/Sourceco")]


def test_terminal_time_cases(spark):
    # Hand-made packages in local time; unlisted times are NULL.
    def d(m, day):
        return dt.datetime(2021 if m == 12 else 2022, m, day)
    cases = [
        ("T1", "delivered", dict(delivered=d(12, 28)), d(12, 28), 1),
        ("T2", "delivery_failed", dict(failed=d(12, 29)), d(12, 29), 3),
        ("T3", "package_closed", dict(delivered=d(12, 28), closing=d(12, 30)), d(12, 28), 4),
        ("T4", "package_lost", dict(failed=d(12, 29), closing=d(12, 30)), d(12, 29), 5),
        ("T5", "package_closed", dict(delivered=d(12, 30), closing=d(12, 30), failed=d(12, 29)), d(12, 29), 5),
        ("T8", "package_closed", dict(delivered=d(12, 28)), None, 6),
        ("T9", "returned_to_shipper", dict(back=d(12, 30)), None, 7),
        ("T10", "returned_to_shipper", dict(back=d(1, 2)), d(1, 2), 8),
        ("T11", "DELIVERED", dict(delivered=d(12, 28)), None, 8),
        ("T13", "package_cancelled", dict(cancelling=d(12, 29)), d(12, 29), 2),
    ]
    cols = ["delivered", "failed", "back", "returned", "closing", "cancelling"]
    rows = [(c[0], c[1], *[c[2].get(k) for k in cols]) for c in cases]
    schema = "case string, status string, " + ", ".join(f"{k} timestamp_ntz" for k in cols)
    df = spark.createDataFrame(rows, schema)
    rule, time = rules.terminal_rule("status", "delivered", "failed", "back", "returned", "closing", "cancelling")
    got = {r.case: (r.t, r.rule) for r in df.select("case", time.alias("t"), rule.alias("rule")).collect()}
    for name, _, _, expected, rule_no in cases:
        assert got[name] == (expected, rule_no), name


def test_first_closure_cutover(spark):
    rows = [("P1", "package_lost", "BD", "2021-04-01 01:59:59"), ("P2", "package_lost", "BD", "2021-04-01 02:00:00"),
            ("P3", "package_closed", "BD", "2021-04-01 01:59:59"), ("P4", "package_cancelled", "XX", "2021-12-01 00:00:00")]
    df = spark.createDataFrame(rows, "unit_code string, action string, venture string, t string").withColumn(
        "create_at", F.col("t").cast("timestamp_ntz"))
    got = {r.unit_code: (r.closed_updated, r.cancelled_updated) for r in pk.first_closure(df).collect()}
    assert got["P1"] == (None, None)
    assert got["P2"] == (dt.datetime(2021, 4, 1), None)
    assert got["P3"] == (dt.datetime(2021, 3, 31, 23, 59, 59), None)
    assert got["P4"] == (None, None)
