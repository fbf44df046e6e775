"""Outputs without one exact answer, checked against exact or brute-force versions."""

import itertools
import math

import pytest

from fleetline.operators import shifts as sh
from fleetline.plans import capacity
from fleetline.sources.tables import Tables
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return scale_dir(request.param)


def test_hourly_cover_plan_laws_and_minimum(spark):
    root = scale_dir("sf0.001")
    t = Tables(spark, root)
    shifts = sh.template_shifts(t.shift_templates(), "three_overlap")
    need = {}
    for r in capacity.required_riders(spark, root).collect():
        need.setdefault((r.warehouse, r.date), [0] * 24)[r.hour] = r.riders
    plan = {}
    for r in capacity.hourly_cover_plan(spark, root).collect():
        plan.setdefault((r.warehouse, r.date), {})[r.shift_no] = (r.riders, r.total_riders)
    assert plan.keys() == need.keys()
    covered = [h for h in range(24) if any(s.start <= h <= s.end for s in shifts)]
    for key, r in need.items():
        y = [plan[key][s.shift_no][0] for s in shifts]
        total = {plan[key][s.shift_no][1] for s in shifts}
        assert total == {sum(y)}
        assert all(sum(y[i] for i, s in enumerate(shifts) if s.start <= h <= s.end) >= r[h] for h in covered)
        peaks = [max(r[h] for h in s.hours()) for s in shifts]
        best = min(sum(x) for x in itertools.product(*[range(p + 1) for p in peaks])
                   if all(sum(x[i] for i, s in enumerate(shifts) if s.start <= h <= s.end) >= r[h] for h in covered))
        assert sum(y) == best


def test_template_comparison_matches_each_plan(spark):
    root = scale_dir("sf0.001")
    t = Tables(spark, root)
    need = {}
    for r in capacity.required_riders(spark, root).collect():
        need.setdefault((r.warehouse, r.date), [0] * 24)[r.hour] = r.riders
    got = {(r.template_id, r.warehouse, r.date): r for r in capacity.shift_template_comparison(spark, root).collect()}
    templates = sh.valid_templates(t.shift_templates())
    assert len(got) == len(templates) * len(need)
    for template_id, shifts in templates.items():
        plan = {}
        for r in capacity.capacity_plan_for(spark, root, template_id).collect():
            plan.setdefault((r.warehouse, r.date), {})[r.shift_no] = r.riders
        for key, r in need.items():
            x = plan[key]
            row = got[(template_id, *key)]
            supplied = [sum(x[s.shift_no] for s in shifts if s.start <= h <= s.end) for h in range(24)]
            assert row.total_riders == sum(x.values())
            assert row.rider_hours == sum(s.length * x[s.shift_no] for s in shifts)
            assert row.short_rider_hours == sum(max(0, r[h] - supplied[h]) for h in range(24))
            assert row.uncovered_hours == sum(
                1 for h in range(24) if r[h] > 0 and not any(s.start <= h <= s.end for s in shifts))
