"""Exact shift plans on hand-sized store-days, and against brute force on random ones."""

import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetline.operators import optimize as opt
from fleetline.operators.shifts import Shift, overlap_hours


def brute_force(r, shifts):
    d = [sum(r[h] for h in s.hours()) for s in shifts]
    u = [max(r[h] for h in s.hours()) for s in shifts]
    k = len(shifts)
    o = [[overlap_hours(a, b) for b in shifts] for a in shifts]
    w = [sum(o[i][j] for i in range(k)) for j in range(k)]
    best, count = None, 0
    for x in itertools.product(*[range(v + 1) for v in u]):
        if all(sum(o[i][j] * x[j] for j in range(k)) >= d[i] for i in range(k)):
            key = (sum(w[j] * x[j] for j in range(k)), x)
            if best is None or key[0] < best[0]:
                best, count = key, 1
            elif key[0] == best[0]:
                count += 1
                best = min(best, key)
    return list(best[1]), best[0], count


def cover_brute_force(r, shifts):
    covered = [h for h in range(24) if any(s.start <= h <= s.end for s in shifts)]
    top = max(r)
    best = None
    for x in itertools.product(range(top + 1), repeat=len(shifts)):
        if all(sum(x[i] for i, s in enumerate(shifts) if s.start <= h <= s.end) >= r[h] for h in covered):
            best = sum(x) if best is None else min(best, sum(x))
    return best


def needs_frame(spark, days):
    rows = [("W", f"2022-01-{i + 1:02d}", *r) for i, r in enumerate(days)]
    cols = "warehouse string, date string, " + ", ".join(f"r_{h} long" for h in range(24))
    return spark.createDataFrame(rows, cols).selectExpr("warehouse", "cast(date as date) as date",
                                                        *[f"r_{h}" for h in range(24)])


def day(from_eight):
    r = [0] * 24
    for i, v in enumerate(from_eight):
        r[8 + i] = v
    return r


NEED = [1, 2, 5, 2, 3, 3, 4, 4]
CASES = [
    ("G1", [(8, 11), (12, 15)], NEED, [3, 4], 28, 9),
    ("G2", [(8, 12), (12, 15)], NEED, [2, 3], 27, 9),
    ("G3", [(8, 13), (10, 15)], NEED, [0, 4], 40, 6),
    ("G4", [(8, 11), (10, 13), (12, 15)], NEED, [2, 1, 3], 38, 9),
    ("G5", [(8, 11), (12, 15)], [0] * 8, [0, 0], 0, 0),
    ("G6", [(8, 9), (8, 11)], [0, 0, 3, 2], [0, 2], 12, 3),
]


def test_hand_sized_cases(spark):
    for name, spec, need, x, objective, cover_total in CASES:
        shifts = [Shift(i, s, e) for i, (s, e) in enumerate(spec)]
        solved = opt.solve_shift_total(needs_frame(spark, [day(need)]), shifts).collect()[0]
        assert [solved[f"x_{i}"] for i in range(len(shifts))] == x, name
        assert solved.objective == objective, name
        cover = opt.solve_hourly_cover(needs_frame(spark, [day(need)]), shifts).collect()[0]
        assert cover.total_riders == cover_total, name


def test_tie_is_counted(spark):
    shifts = [Shift(0, 8, 13), Shift(1, 10, 15)]
    row = opt.count_optima(needs_frame(spark, [day(NEED)]), shifts).collect()[0]
    assert row.optimal_plans == 2 and row.objective == 40


def test_search_limit_names_the_store_day(spark):
    shifts = [Shift(0, 8, 11), Shift(1, 10, 13), Shift(2, 12, 15)]
    df = opt.solve_shift_total(needs_frame(spark, [day(NEED)]), shifts, max_candidates=5)
    try:
        df.collect()
    except Exception as err:
        assert "W on 2022-01-01" in str(err)
    else:
        raise AssertionError("limit not enforced")


shift_lists = st.lists(
    st.tuples(st.integers(6, 14), st.integers(0, 6)).map(lambda t: (t[0], min(23, t[0] + t[1]))),
    min_size=1, max_size=3, unique=True,
)
need_lists = st.lists(st.integers(0, 4), min_size=10, max_size=10)


@settings(max_examples=25, deadline=None)
@given(spec=shift_lists, needs=st.lists(need_lists, min_size=1, max_size=3))
def test_matches_brute_force(spark, spec, needs):
    shifts = [Shift(i, s, e) for i, (s, e) in enumerate(spec)]
    days = []
    for n in needs:
        r = [0] * 24
        r[6:16] = n
        days.append(r)
    frame = needs_frame(spark, days)
    solved = opt.solve_shift_total(frame, shifts).orderBy("date").collect()
    counted = opt.count_optima(frame, shifts).orderBy("date").collect()
    cover = opt.solve_hourly_cover(frame, shifts).orderBy("date").collect()
    for r, row, cnt, cov in zip(days, solved, counted, cover):
        x, cost, ties = brute_force(r, shifts)
        assert [row[f"x_{s.shift_no}"] for s in shifts] == x
        assert row.objective == cost and cnt.objective == cost and cnt.optimal_plans == ties
        y = [cov[f"y_{s.shift_no}"] for s in shifts]
        assert all(sum(y[i] for i, s in enumerate(shifts) if s.start <= h <= s.end) >= r[h]
                   for h in range(24) if any(s.start <= h <= s.end for s in shifts))
        assert cov.total_riders == cover_brute_force(r, shifts) == sum(y)


def test_bounded_search_equals_the_full_one(spark, monkeypatch):
    """Uneven days, so that some plans are held by a shift's peak or by zero."""
    rng = random.Random(6)
    shifts = [Shift(0, 7, 11), Shift(1, 10, 14), Shift(2, 13, 18), Shift(3, 17, 23)]
    days = [[rng.choice([0, 0, rng.randint(0, 4), rng.randint(0, 25)]) for _ in range(24)] for _ in range(60)]
    frame = needs_frame(spark, days[:28])
    bounded = opt.solve_shift_total(frame, shifts).orderBy("date").collect(), opt.count_optima(frame, shifts).orderBy("date").collect()
    monkeypatch.setattr(opt, "MAX_BOUNDED", 0)
    assert bounded == (opt.solve_shift_total(frame, shifts).orderBy("date").collect(),
                       opt.count_optima(frame, shifts).orderBy("date").collect())


def three_overlap_plan(r):
    """The best plan of shifts 6-13, 10-17 and 14-21, by trying every number of riders on the middle one."""
    d, u = ([f(r[s : s + 8]) for s in (6, 10, 14)] for f in (sum, max))
    middle = np.arange(u[1] + 1)
    first, last = (np.maximum(-((4 * middle - need) // 8), 0) for need in (d[0], d[2]))
    both = np.maximum(first + last, -((8 * middle - d[1]) // 4))
    first = np.maximum(first, both - u[2])
    plans = zip((12 * both + 16 * middle).tolist(), first.tolist(), middle.tolist(), (both - first).tolist())
    return min(p for p in plans if p[1] <= u[0] and p[3] <= u[2])


def test_very_busy_store_days_are_solved_exactly(spark):
    rng = random.Random(9)
    shifts = [Shift(0, 6, 13), Shift(1, 10, 17), Shift(2, 14, 21)]
    days = [[rng.randint(0, 20_000) for _ in range(24)] for _ in range(20)]
    days += [[20_000 * (h == peak) for h in range(24)] for peak in (7, 11, 15, 20)]
    days += [[20_000 if 10 <= h < 18 else rng.randint(0, 9) for h in range(24)]]
    solved = opt.solve_shift_total(needs_frame(spark, days), shifts).orderBy("date").collect()
    assert [(r.objective, r.x_0, r.x_1, r.x_2) for r in solved] == [three_overlap_plan(d) for d in days]
