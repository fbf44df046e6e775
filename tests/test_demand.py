"""Required riders, zero filling and shift parsing on small hand-made tables."""

import pytest

from fleetline.operators import demand as dm
from fleetline.operators import shifts as sh


def riders(spark, orders, util, buffer):
    fc = spark.createDataFrame([("W", "2022-01-01", 9, orders)],
                               "warehouse string, date string, hour int, forecasted_orders double")
    fc = fc.selectExpr("warehouse", "cast(date as date) date", "hour", "forecasted_orders")
    pr = spark.createDataFrame([("W", "c", util)], "warehouse string, city string, potential_utilization double")
    return [r.riders for r in dm.required_riders(fc, pr, buffer).collect()]


@pytest.mark.parametrize("orders,util,buffer,expected", [
    (10.0, 2.5, 1.0, [4]), (11.0, 2.5, 1.0, [5]), (10.0, 2.5, 0.8, [5]), (21.0, 2.5, 0.7, [13]),
    (0.0, 2.5, 1.0, [0]), (10.0, None, 1.0, []), (0.0, 0.0, 1.0, []), (None, 2.5, 1.0, []),
])
def test_required_riders(spark, orders, util, buffer, expected):
    assert riders(spark, orders, util, buffer) == expected


def test_positive_orders_over_zero_productivity_fail(spark):
    with pytest.raises(Exception, match="positive orders with zero productivity"):
        riders(spark, 10.0, 0.0, 1.0)


def test_buffer_must_be_positive(spark):
    with pytest.raises(ValueError):
        riders(spark, 10.0, 2.5, 0.0)


def test_zero_fill_marks_missing_slots(spark):
    fc = spark.createDataFrame(
        [("A", "2022-01-01", 0, 3.0), ("A", "2022-01-01", 0, 3.0), ("B", "2022-01-02", 5, None)],
        "warehouse string, date string, hour int, forecasted_orders double",
    ).selectExpr("warehouse", "cast(date as date) date", "hour", "forecasted_orders")
    rows = {(r.warehouse, str(r.date), r.hour): (r.forecasted_orders, r.filled)
            for r in dm.zero_filled_forecast(fc).collect()}
    assert len(rows) == 2 * 2 * 24
    assert rows[("A", "2022-01-01", 0)] == (3.0, False)
    assert rows[("B", "2022-01-02", 5)] == (None, False)
    assert rows[("A", "2022-01-02", 5)] == (0.0, True)


def test_shift_table_problems(spark):
    rows = [("t", 0, "8,12"), ("t", 1, "12,15"), ("bad", 0, "22,6"), ("bad", 1, "9;17"),
            ("bad", 2, "10,25"), ("dup", 0, "8,15"), ("dup", 1, " 8 ,15"), ("sp", 0, " 6,13"),
            ("sp", 1, "14,21 "), ("neg", 0, "-1,5")]
    df = spark.createDataFrame(rows, "template_id string, shift_no int, hours string")
    out = {(r.template_id, r.shift_no): r for r in sh.shift_table(df).collect()}
    assert out[("t", 0)].problem is None and out[("t", 0)].template_ok
    assert out[("bad", 0)].problem == "overnight"
    assert out[("bad", 1)].problem == "unparsable" and out[("bad", 1)].shift_label is None
    assert out[("bad", 2)].problem == "out_of_range"
    assert out[("dup", 1)].problem == "repeated" and not out[("dup", 0)].template_ok
    assert out[("sp", 1)].shift_label == "capacity_shift_14_21" and out[("sp", 1)].template_ok
    assert out[("neg", 0)].problem == "unparsable"
    with pytest.raises(ValueError, match="invalid"):
        sh.template_shifts(df, "bad")
    assert [s.start for s in sh.template_shifts(df, "sp")] == [6, 14]


def test_components_sweep(spark):
    rows = [("c", 0, "7,11"), ("c", 1, "10,14"), ("c", 2, "13,18"), ("c", 3, "17,23"),
            ("e", 0, "0,7"), ("e", 1, "8,15"), ("e", 2, "16,23")]
    df = spark.createDataFrame(rows, "template_id string, shift_no int, hours string")
    out = {(r.template_id, r.shift_no): (r.component, r.component_size)
           for r in sh.shift_overlap_components(df).collect()}
    assert all(out[("c", i)] == (0, 4) for i in range(4))
    assert [out[("e", i)] for i in range(3)] == [(0, 1), (1, 1), (2, 1)]
