"""Classification rules of the weekly terminal report, as Column expressions.

Pattern matches are case-sensitive substrings; a NULL text matches nothing.
The first rule that applies wins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetline.functions.localtime import VENTURE_OFFSET_MINUTES, ntz_literal

# Statuses a package can end the week in to be reported (compared lower-cased).
REPORTED_STATUSES = [
    "delivered",
    "delivery_failed",
    "returned_to_shipper",
    "on_the_way_back_to_shipper",
    "package_closed",
    "package_scrapped",
    "package_damaged",
    "package_lost",
]

# Statuses that mean the package was closed.
CLOSED_STATUSES = ["package_closed", "package_scrapped", "package_damaged", "package_lost"]

# Current-log actions that close a package: closed always; the other three only
# from the cut-over day below.
CLOSING_ACTION = "package_closed"
LATE_CLOSING_ACTIONS = ["package_scrapped", "package_damaged", "package_lost"]
CANCELLING_ACTION = "package_cancelled"
LATE_CLOSING_FROM = dt.datetime(2021, 4, 1)

# Before this local time, a package without delivery or closing takes its
# failed time; from it on, the first of failed, back-to-shipper and returned.
RETURN_RULE_CUTOVER = dt.datetime(2022, 1, 1)

# Sri Lankan last-mile nodes run by partners although their carrier name says DEX.
LK_PARTNER_NODES = [
    "APR", "BAT", "POL", "HAT", "JFR", "LK-LMP-KES", "KMO", "ANU", "LK-LMP-SNT",
    "HMB", "MLT", "NSA", "GAL", "DAM", "NPT", "MON", "NSI", "MTL",
]

# Cities named inside the destination address, checked in this order.
NAMED_CITIES = ["Colombo", "Kathmandu", "Lalitpur", "Landikotal"]

# Seller name fragments of the group's own grocery sellers.
OWN_SELLER_PATTERNS = ["Sourceco", "SourceCo", "DFresh", "Laughs Supermarket", "Colombo WH SourceCo"]

# Carrier name fragments: the own fleet's, those it has outside Sri Lanka only, its
# warehouses' own riders, and partners.
FLEET_PATTERN = "DEX"
FOREIGN_FLEET_PATTERNS = ["MM-ShopEX"]
WAREHOUSE_FLEET_PATTERNS = ["Forree", "For-WH"]
PARTNER_PATTERNS = ["LMP"]


@dataclass(frozen=True)
class ReportRules:
    """All that can be changed about the report's rules; the defaults are those in force."""

    offset_minutes: dict[str, int] = field(default_factory=lambda: dict(VENTURE_OFFSET_MINUTES))
    late_closing_from: dt.datetime = LATE_CLOSING_FROM
    return_cutover: dt.datetime = RETURN_RULE_CUTOVER
    partner_nodes: tuple[str, ...] = tuple(LK_PARTNER_NODES)
    named_cities: tuple[str, ...] = tuple(NAMED_CITIES)
    own_seller_patterns: tuple[str, ...] = tuple(OWN_SELLER_PATTERNS)
    fleet_pattern: str = FLEET_PATTERN
    foreign_fleet_patterns: tuple[str, ...] = tuple(FOREIGN_FLEET_PATTERNS)
    warehouse_fleet_patterns: tuple[str, ...] = tuple(WAREHOUSE_FLEET_PATTERNS)
    partner_patterns: tuple[str, ...] = tuple(PARTNER_PATTERNS)


IN_FORCE = ReportRules()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_any(text: Column, patterns) -> Column:
    cond = F.lit(False)
    for p in patterns:
        c = F.coalesce(text.contains(F.lit(p)), F.lit(False))
        cond = cond | c
    return cond


def payment_class(payment_type: Column | str) -> Column:
    """'COD' when the payment type contains COD, otherwise (NULL too) 'Prepaid'."""
    return F.when(_contains_any(_col(payment_type), ["COD"]), F.lit("COD")).otherwise(F.lit("Prepaid"))


def carrier_class(
    venture: Column | str, carrier: Column | str, node: Column | str, rule_set: ReportRules = IN_FORCE,
) -> Column:
    """Last-mile carrier class: own fleet 'DEX', partner 'LMP' or third party '3PL'."""
    v, name, n = _col(venture), _col(carrier), _col(node)
    is_lk = F.coalesce(v == F.lit("LK"), F.lit(False))
    not_lk = F.coalesce(v != F.lit("LK"), F.lit(False))
    fleet = _contains_any(name, [rule_set.fleet_pattern])
    listed = F.coalesce(n.isin(*rule_set.partner_nodes), F.lit(False)) if rule_set.partner_nodes else F.lit(False)
    return (
        F.when(not_lk & (fleet | _contains_any(name, rule_set.foreign_fleet_patterns)), F.lit("DEX"))
        .when(is_lk & fleet & n.isNotNull() & ~listed, F.lit("DEX"))
        .when(_contains_any(name, rule_set.warehouse_fleet_patterns), F.lit("DEX"))
        .when(_contains_any(name, rule_set.partner_patterns), F.lit("LMP"))
        .when(is_lk & fleet & listed, F.lit("LMP"))
        .otherwise(F.lit("3PL"))
    )


def destination_city(address: Column | str, rule_set: ReportRules = IN_FORCE) -> Column:
    """First named city in the address, else the text before the first '-', untrimmed."""
    a = _col(address)
    named = [F.when(a.contains(F.lit(city)), F.lit(city)) for city in rule_set.named_cities]
    return F.coalesce(*named, F.substring_index(a, "-", 1))


def seller_class(seller_name: Column | str, rule_set: ReportRules = IN_FORCE) -> Column:
    """'DFresh/Sourceco' for the group's own sellers, otherwise (NULL too) 'Normal'."""
    return (
        F.when(_contains_any(_col(seller_name), rule_set.own_seller_patterns), F.lit("DFresh/Sourceco"))
        .otherwise(F.lit("Normal"))
    )


def shipping_category(origin_type: Column | str, shipping_type: Column | str) -> Column:
    """'Crossborder' when that is the package's own origin, otherwise its shipping type."""
    return F.when(
        F.coalesce(_col(origin_type) == F.lit("Crossborder"), F.lit(False)), F.lit("Crossborder")
    ).otherwise(_col(shipping_type))


def delivered_flag(status: Column | str) -> Column:
    """1 when the status is exactly 'delivered', else 0."""
    return F.when(
        F.coalesce(_col(status) == F.lit("delivered"), F.lit(False)), F.lit(1)
    ).otherwise(F.lit(0))


def clean_courier_name(name: Column | str) -> Column:
    """Courier name with every comma replaced by a hyphen (commas break the CSV export)."""
    return F.replace(_col(name), F.lit(","), F.lit("-"))


def closure_time(current: Column | str, legacy: Column | str) -> Column:
    """The current log's time, or the legacy log's when the current one has none."""
    return F.coalesce(_col(current), _col(legacy))


def terminal_rule(
    status: Column | str,
    delivered: Column | str,
    failed: Column | str,
    back: Column | str,
    returned: Column | str,
    closing: Column | str,
    cancelling: Column | str,
    cutover: dt.datetime = RETURN_RULE_CUTOVER,
) -> tuple[Column, Column]:
    """(rule_no, terminal time) by the eight ordered settlement rules.

    Statuses compare exactly; comparisons with NULL are false.
    """
    s, d, f, c = _col(status), _col(delivered), _col(failed), _col(closing)
    fallback = F.coalesce(f, _col(back), _col(returned))
    closed = F.coalesce(s.isin(CLOSED_STATUSES), F.lit(False))
    conds = [
        F.coalesce(s == F.lit("delivered"), F.lit(False)),
        F.coalesce(s == F.lit(CANCELLING_ACTION), F.lit(False)),
        F.coalesce(s == F.lit("delivery_failed"), F.lit(False)),
        closed & F.coalesce(d < c, F.lit(False)),
        closed & F.coalesce(f < c, F.lit(False)),
        closed,
        F.coalesce(fallback < ntz_literal(cutover), F.lit(False)),
    ]
    values = [d, _col(cancelling), f, d, f, c, f]
    rule = None
    time = None
    for i, (cond, val) in enumerate(zip(conds, values), start=1):
        rule = F.when(cond, F.lit(i)) if rule is None else rule.when(cond, F.lit(i))
        time = F.when(cond, val) if time is None else time.when(cond, val)
    return rule.otherwise(F.lit(8)), time.otherwise(fallback)
