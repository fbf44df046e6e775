"""Exact rider allocation per store-day, as Spark column expressions.

For one store and day let ``r[h]`` be the riders required at hour ``h`` and
``H[i]`` the inclusive hours of shift ``i``:

    O[i][j] = hours shared by shifts i and j
    D[i]    = sum of r[h] over H[i]        (rider-hours needed in the shift)
    U[i]    = max of r[h] over H[i]        (peak need, caps the shift's riders)

The **shift-total model** picks integers ``0 <= x[i] <= U[i]`` with
``sum_j O[i][j] x[j] >= D[i]`` for every shift, minimising
``sum_j w[j] x[j]`` with ``w[j] = sum_i O[i][j]``; among several optima it
takes the lexicographically smallest ``x`` in shift order.

The **hourly-cover model** picks integers ``x[i] >= 0`` such that every hour
inside some shift has at least ``r[h]`` riders on the shifts covering it,
minimising ``sum x``.

Each store-day is one row holding its 24 hourly needs, so a problem never
leaves its task and the planner needs no shuffle beyond the one that builds
the rows.  The template is known on the driver, which turns its structure
into the expressions:

* Shifts split into components linked by shared hours; each solves alone.
* A single shift has the closed form ``ceil(D / length)``.
* Otherwise a set of *free* shifts is chosen such that no constraint
  involves two of them.  For each assignment of the remaining (*searched*)
  shifts, every free shift's best value is its smallest feasible value, found
  by integer arithmetic.  A fold over the searched shifts' ranges keeps the
  least ``(infeasible, cost, x...)`` struct, which is the optimum with the
  tie-break.
* The ranges don't grow with the number of riders.  Rounding the best fractional
  plan up costs less than the sum of all ``w[j]`` more, so every optimum lies among
  the plans up to that cost, and linear-programming duality bounds each shift's
  riders there.  The bounds are sums of ``D`` and ``U`` with factors that depend on
  the template alone.  The search size is still checked per store-day, and one above
  the limit fails the job by name rather than return an inexact plan.
* The hourly-cover model is an interval covering problem, solved exactly by a
  sweep over the hours that gives any shortfall to the covering shift that
  ends last (lowest shift number on ties).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.operators import duality
from fleetline.operators.shifts import Shift, components, overlap_hours

HOURS = list(range(24))

# Linked shifts at most for which the searched ranges are bounded by duality.
MAX_BOUNDED = 6

# Default cap on the candidate assignments one store-day may search.
DEFAULT_MAX_CANDIDATES = 50_000_000


def need_col(h: int) -> str:
    return f"r_{h}"


def orders_col(h: int) -> str:
    return f"o_{h}"


def day_needs(
    demand: DataFrame, keys: tuple[str, ...] = ("warehouse", "date"), shifts: list[Shift] | None = None,
    with_orders: bool = False,
) -> DataFrame:
    """One row per (warehouse, date) with demand, holding ``r_0..r_23`` (0 where absent).

    With ``shifts``, the same aggregation also yields ``need_{i}`` and
    ``peak_{i}``, so the solver's expressions read stored columns.  With
    ``with_orders``, ``o_0..o_23`` keep each hour's orders (NULL where the hour
    has no demand row), so hourly detail can be rebuilt without a join.
    """
    # SQL text, not Column calls: every call costs a trip to the JVM, and there are hundreds of terms.
    hourly = [f"coalesce(max(CASE WHEN hour = {h} THEN riders END), 0L) AS {need_col(h)}" for h in HOURS]
    if with_orders:
        hourly += [f"max(CASE WHEN hour = {h} THEN forecasted_orders END) AS {orders_col(h)}" for h in HOURS]
    for s in shifts or []:
        inside = f"CASE WHEN hour BETWEEN {s.start} AND {s.end} THEN riders END"
        hourly += [f"coalesce(sum({inside}), 0L) AS need_{s.shift_no}", f"coalesce(max({inside}), 0L) AS peak_{s.shift_no}"]
    rows = demand.groupBy(*keys).agg(*map(F.expr, hourly))
    # A store-day row is a few hundred bytes but carries the whole search, so
    # size-based coalescing would pack the solver into a handful of tasks; the
    # rows are spread over the session's shuffle partitions instead.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys)


def shift_need(s: Shift) -> Column:
    """D for one shift: rider-hours needed inside it."""
    return F.expr(" + ".join(map(need_col, s.hours())))


def shift_peak(s: Shift) -> Column:
    """U for one shift: its peak hourly need."""
    hours = [need_col(h) for h in s.hours()]
    return F.expr(f"greatest({', '.join([*hours, hours[0]])})")


def with_requirements(needs: DataFrame, shifts: list[Shift], prefix: str = "") -> DataFrame:
    """Add ``need_{i}`` (D) and ``peak_{i}`` (U) for every shift, unless already present."""
    if all(f"{prefix}need_{s.shift_no}" in needs.columns and f"{prefix}peak_{s.shift_no}" in needs.columns
           for s in shifts):
        return needs
    return needs.withColumns(
        {**{f"{prefix}need_{s.shift_no}": shift_need(s) for s in shifts},
         **{f"{prefix}peak_{s.shift_no}": shift_peak(s) for s in shifts}}
    )


def _ceil_div_pos(num: Column, den: int) -> Column:
    """ceil(max(num, 0) / den) for a positive integer ``den``."""
    return F.floor((F.greatest(num, F.lit(0)) + F.lit(den - 1)) / F.lit(den)).cast("long")


def _split_free(group: list[Shift]) -> tuple[list[Shift], list[Shift]]:
    """Pick free shifts so that no shift overlaps two of them; the rest are searched.

    Small groups try every subset and keep the one that leaves the fewest and
    shortest shifts to search (longer shifts tend to have higher peaks); large
    groups take free shifts greedily, fewest overlaps first.
    """
    ids = [s.shift_no for s in group]
    touches = {s.shift_no: {t.shift_no for t in group if overlap_hours(s, t) > 0} for s in group}
    by_id = {s.shift_no: s for s in group}

    def compatible(chosen: list[int]) -> bool:
        seen: set[int] = set()
        for f in chosen:
            if touches[f] & seen:
                return False
            seen |= touches[f]
        return True

    if len(group) <= 12:
        best_key, best = None, []
        for mask in range(1 << len(ids)):
            chosen = [ids[b] for b in range(len(ids)) if mask >> b & 1]
            if not compatible(chosen):
                continue
            rest = [by_id[i] for i in ids if i not in chosen]
            key = (len(rest), sum(math.log(s.length + 1) for s in rest), chosen)
            if best_key is None or key < best_key:
                best_key, best = key, chosen
        free_ids = best
    else:
        free_ids = []
        for s in sorted(group, key=lambda s: (len(touches[s.shift_no]), s.shift_no)):
            if compatible(free_ids + [s.shift_no]):
                free_ids.append(s.shift_no)
    free = [by_id[i] for i in sorted(free_ids)]
    searched = [s for s in group if s.shift_no not in free_ids]
    return free, searched


def _let(candidate: tuple[Column, Column, dict[int, Column]], acc: Column, merge) -> Column:
    """Evaluate feasibility and cost once, then ``merge(acc, feasible, cost, x)`` on the bound values."""
    feasible, cost, x = candidate
    bound = F.struct(feasible.alias("ok"), cost.alias("cost"))
    return F.aggregate(F.array(bound), acc, lambda a, b: merge(a, b["ok"], b["cost"], x))


class _Component:
    """Expression builders for one group of overlapping shifts."""

    def __init__(self, group: list[Shift], prefix: str = ""):
        self.group = group
        self.prefix = prefix
        self.free, self.searched = _split_free(group)
        self.o = {(a.shift_no, b.shift_no): overlap_hours(a, b) for a in group for b in group}
        self.weight = {j.shift_no: sum(self.o[(i.shift_no, j.shift_no)] for i in group) for j in group}

    def _name(self, what: str, s: Shift) -> str:
        return f"{self.prefix}{what}_{s.shift_no}"

    def _greatest(self, factors: np.ndarray, extra: str = "") -> str:
        """SQL for the greatest worth of D, less U, less ``extra``, among some rows of factors."""
        names = [self._name(what, s) for what in ("need", "peak") for s in self.group] + [extra]
        signs = np.repeat([1, -1, -1], [len(self.group), len(self.group), 1])
        sums = [" + ".join(f"{sign * f!r}D * {name}" for f, sign, name in zip(row.tolist(), signs.tolist(), names) if f) or "0D"
                for row in factors]
        return f"greatest({', '.join([*sums, sums[0]])})"

    def with_ranges(self, df: DataFrame) -> DataFrame:
        """Add the least and greatest riders that any optimum can have on each searched shift."""
        k = len(self.group)
        if k > MAX_BOUNDED:
            return df.withColumns({
                **{self._name("from", s): F.lit(0).cast("long") for s in self.searched},
                **{self._name("to", s): self.peak(s) for s in self.searched}})
        shared = np.array([[self.o[(i.shift_no, j.shift_no)] for i in self.group] for j in self.group], float)
        weight = np.array([self.weight[s.shift_no] for s in self.group], float)
        signs = np.repeat([1, -1, -1], [k, k, 1])
        fractional = duality.corners(np.hstack([shared, -np.eye(k)]), weight, signs[:-1])
        top = self._name("top", self.group[0])
        df = df.withColumn(top, F.expr(f"ceil({self._greatest(fractional)} + {float(weight.sum())!r}D)"))
        # Plans that cost ``top`` at most: what they put on one shift, from below and from above.
        limited = np.hstack([shared, -np.eye(k), -weight[:, None]])
        ranges = {}
        for s in self.searched:
            unit = np.array([float(t is s) for t in self.group])
            least, most = (self._greatest(duality.corners(limited, side, signs), top) for side in (unit, -unit))
            ranges[self._name("from", s)] = F.greatest(F.expr(f"ceil({least} - 1e-6D)"), F.lit(0))
            ranges[self._name("to", s)] = F.least(F.expr(f"floor(1e-6D - {most})"), self.peak(s))
        return df.withColumns(ranges)

    def need(self, s: Shift) -> Column:
        return F.col(f"{self.prefix}need_{s.shift_no}")

    def peak(self, s: Shift) -> Column:
        return F.col(f"{self.prefix}peak_{s.shift_no}")

    def _supplied(self, i: Shift, values: dict[int, Column]) -> Column:
        """Rider-hours the searched shifts put inside shift ``i``."""
        return sum(
            (F.lit(self.o[(i.shift_no, s.shift_no)]) * values[s.shift_no]
             for s in self.searched if self.o[(i.shift_no, s.shift_no)] > 0),
            F.lit(0).cast("long"),
        )

    def free_lows(self, values: dict[int, Column]) -> dict[int, Column]:
        """Least value of each free shift meeting every constraint it appears in."""
        lows = {}
        for f in self.free:
            parts = [
                _ceil_div_pos(self.need(i) - self._supplied(i, values), self.o[(i.shift_no, f.shift_no)])
                for i in self.group if self.o[(i.shift_no, f.shift_no)] > 0
            ]
            lows[f.shift_no] = parts[0] if len(parts) == 1 else F.greatest(*parts)
        return lows

    def candidate(self, values: dict[int, Column], lows: dict[int, Column]) -> tuple[Column, Column, dict[int, Column]]:
        """(feasible, cost, x) for searched values and the free shifts' least values."""
        x = {**values, **lows}
        feasible = F.lit(True)
        for f in self.free:
            feasible = feasible & (lows[f.shift_no] <= self.peak(f))
        free_ids = {f.shift_no for f in self.free}
        for i in self.group:
            if any(self.o[(i.shift_no, f)] > 0 for f in free_ids):
                continue
            feasible = feasible & (self._supplied(i, values) >= self.need(i))
        cost = sum((F.lit(self.weight[j]) * x[j] for j in x), F.lit(0).cast("long"))
        return feasible, cost, x

    def search_size(self) -> Column:
        """Candidate assignments this store-day searches (as a double)."""
        size = F.lit(1.0)
        for s in self.searched:
            size = size * (F.col(self._name("to", s)) - F.col(self._name("from", s)) + F.lit(1.0))
        return size

    def fold(self, init: Column, merge: Callable[[Column, Column, Column, dict[int, Column]], Column]) -> Column:
        """Fold ``merge(acc, feasible, cost, x)`` over every searched assignment."""

        def level(depth: int, acc: Column, values: dict[int, Column]) -> Column:
            if depth == len(self.searched):
                lows = self.free_lows(values)
                if not lows:
                    return _let(self.candidate(values, {}), acc, merge)
                # Lambdas share no subexpressions, so each free shift's least
                # value is computed once and bound for the rest of the step.
                bound = F.struct(*[lows[f].alias(f"l{f}") for f in lows])
                return F.aggregate(
                    F.array(bound), acc,
                    lambda a, b: _let(self.candidate(values, {f: b[f"l{f}"] for f in lows}), a, merge),
                )
            s = self.searched[depth]
            return F.aggregate(
                F.sequence(F.col(self._name("from", s)), F.col(self._name("to", s))),
                acc,
                lambda a, v: level(depth + 1, a, {**values, s.shift_no: v}),
            )

        return level(0, init, {})

    def optimum(self) -> Column:
        """Least (infeasible, cost, x in shift order) struct over the search."""
        names = [f"x_{s.shift_no}" for s in self.group]
        init = F.struct(
            F.lit(1).alias("infeasible"), F.lit(0).cast("long").alias("cost"),
            *[F.lit(0).cast("long").alias(n) for n in names],
        )

        def merge(acc, feasible, cost, x):
            cand = F.struct(
                F.lit(0).alias("infeasible"), cost.alias("cost"),
                *[x[s.shift_no].alias(f"x_{s.shift_no}") for s in self.group],
            )
            return F.when(feasible, F.least(acc, cand)).otherwise(acc)

        return self.fold(init, merge)

    def optimum_count(self) -> Column:
        """(cost, number of optimal x) struct over the search."""
        init = F.struct(F.lit(1).alias("infeasible"), F.lit(0).cast("long").alias("cost"),
                        F.lit(0).cast("long").alias("n"))

        def merge(acc, feasible, cost, x):
            better = feasible & ((acc["infeasible"] == F.lit(1)) | (cost < acc["cost"]))
            same = feasible & (acc["infeasible"] == F.lit(0)) & (cost == acc["cost"])
            return (
                F.when(better, F.struct(F.lit(0).alias("infeasible"), cost.alias("cost"),
                                        F.lit(1).cast("long").alias("n")))
                .when(same, F.struct(acc["infeasible"].alias("infeasible"), acc["cost"].alias("cost"),
                                     (acc["n"] + F.lit(1)).alias("n")))
                .otherwise(acc)
            )

        return self.fold(init, merge)


def _store_day(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.col("warehouse"), F.lit(" on "), F.col("date").cast("string"))


def _limit_guard(comp: _Component, max_candidates: int) -> Column:
    """Fails the job, naming the store-day, when its search exceeds the limit."""
    return F.when(
        comp.search_size() > F.lit(float(max_candidates)),
        F.raise_error(_store_day(f"exact search above {max_candidates} candidates for ")),
    )


def solve_shift_total(
    needs: DataFrame, shifts: list[Shift], max_candidates: int = DEFAULT_MAX_CANDIDATES, prefix: str = ""
) -> DataFrame:
    """Add ``x_{i}`` (riders per shift) and ``objective`` under the shift-total model.

    ``needs`` is the output of :func:`day_needs`.  Fails if a store-day has no
    feasible plan or its search is larger than ``max_candidates``.  With a
    ``prefix``, every added column carries it, so several templates can be
    solved side by side on the same rows.
    """
    df = with_requirements(needs, shifts, prefix)
    xs: dict[int, Column] = {}
    for group in components(shifts):
        if len(group) == 1:
            s = group[0]
            xs[s.shift_no] = _ceil_div_pos(F.col(f"{prefix}need_{s.shift_no}"), s.length)
            continue
        comp = _Component(group, prefix)
        name = f"{prefix}opt_" + "_".join(str(s.shift_no) for s in group)
        df = comp.with_ranges(df).withColumn(name, F.when(_limit_guard(comp, max_candidates).isNull(), comp.optimum()))
        for s in group:
            # Every rider count carries the feasibility check, so pruning
            # other columns can never skip it.
            xs[s.shift_no] = F.when(
                F.col(name)["infeasible"] == F.lit(1), F.raise_error(_store_day("no feasible plan for "))
            ).otherwise(F.col(name)[f"x_{s.shift_no}"])
    df = df.withColumns({f"{prefix}x_{i}": xs[i].cast("long") for i in xs})
    weight = {j.shift_no: sum(overlap_hours(i, j) for i in shifts) for j in shifts}
    objective = sum((F.lit(weight[s.shift_no]) * F.col(f"{prefix}x_{s.shift_no}") for s in shifts),
                    F.lit(0).cast("long"))
    added = {f"{prefix}need_{s.shift_no}" for s in shifts} | {f"{prefix}peak_{s.shift_no}" for s in shifts}
    keep = [c for c in needs.columns if not c.startswith("r_") and c not in added]
    keep += [c for c in needs.columns if c.startswith("r_")]
    keep += [f"{prefix}need_{s.shift_no}" for s in shifts] + [f"{prefix}peak_{s.shift_no}" for s in shifts]
    return df.select(*keep, *[f"{prefix}x_{s.shift_no}" for s in shifts], objective.alias(f"{prefix}objective"))


def count_optima(needs: DataFrame, shifts: list[Shift], max_candidates: int = DEFAULT_MAX_CANDIDATES) -> DataFrame:
    """Per store-day: the minimal objective and the number of optimal plans reaching it."""
    df = with_requirements(needs, shifts)
    total_cost = F.lit(0).cast("long")
    total_n = F.lit(1).cast("long")
    for group in components(shifts):
        if len(group) == 1:
            s = group[0]
            total_cost = total_cost + F.lit(s.length) * _ceil_div_pos(F.col(f"need_{s.shift_no}"), s.length)
            continue
        comp = _Component(group)
        name = "cnt_" + "_".join(str(s.shift_no) for s in group)
        df = comp.with_ranges(df).withColumn(name, F.when(_limit_guard(comp, max_candidates).isNull(), comp.optimum_count()))
        total_cost = total_cost + F.col(name)["cost"]
        total_n = total_n * F.col(name)["n"]
    return df.select("warehouse", "date", total_n.alias("optimal_plans"), total_cost.alias("objective"))


def plan_rows(solved: DataFrame, shifts: list[Shift]) -> DataFrame:
    """One row per (warehouse, date, shift_no) with shift_label and riders."""
    return solved.select(
        "warehouse",
        "date",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s.shift_no).alias("shift_no"),
                        F.lit(s.label).alias("shift_label"),
                        F.col(f"x_{s.shift_no}").alias("riders"),
                    )
                    for s in shifts
                ]
            )
        ),
    )


def supplied_sql(hour: int, shifts: list[Shift], prefix: str = "x_") -> str:
    """SQL for the riders on the shifts whose hours contain ``hour`` (0 when none does); ``prefix`` names the rider columns."""
    return " + ".join(["0L", *[f"{prefix}{s.shift_no}" for s in shifts if s.start <= hour <= s.end]])


def supplied_at(hour: int, shifts: list[Shift], prefix: str = "x_") -> Column:
    """:func:`supplied_sql` as a column."""
    return F.expr(supplied_sql(hour, shifts, prefix))


def solve_hourly_cover(needs: DataFrame, shifts: list[Shift]) -> DataFrame:
    """Add ``y_{i}`` and ``total_riders`` under the hourly-cover model (exact sweep)."""
    k = len(shifts)
    index = {s.shift_no: n for n, s in enumerate(shifts)}
    best = []
    cover = []
    for h in HOURS:
        covering = [s for s in shifts if s.start <= h <= s.end]
        cover.append([s.start <= h <= s.end for s in shifts])
        if covering:
            top = max(covering, key=lambda s: (s.end, -s.shift_no))
            best.append(index[top.shift_no])
        else:
            best.append(-1)
    best_arr = F.array(*[F.lit(b) for b in best])
    cover_arr = F.array(*[F.array(*[F.lit(c) for c in row]) for row in cover])
    need_arr = F.array(*[F.col(need_col(h)) for h in HOURS])

    def step(x: Column, h: Column) -> Column:
        supply = F.aggregate(
            F.sequence(F.lit(0), F.lit(k - 1)),
            F.lit(0).cast("long"),
            lambda acc, i: acc + F.when(F.get(F.get(cover_arr, h), i), F.get(x, i)).otherwise(F.lit(0).cast("long")),
        )
        short = F.greatest(F.get(need_arr, h) - supply, F.lit(0).cast("long"))
        return F.transform(
            x, lambda xi, i: xi + F.when(F.get(best_arr, h) == i, short).otherwise(F.lit(0).cast("long"))
        )

    plan = F.aggregate(
        F.sequence(F.lit(0), F.lit(23)), F.array_repeat(F.lit(0).cast("long"), k), step
    )
    df = needs.withColumn("_cover", plan)
    return df.select(
        *needs.columns,
        *[F.get(F.col("_cover"), index[s.shift_no]).alias(f"y_{s.shift_no}") for s in shifts],
        F.aggregate("_cover", F.lit(0).cast("long"), lambda a, v: a + v).alias("total_riders"),
    )
