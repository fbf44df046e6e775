"""Reference SQL (DuckDB) stating what several published outputs return.

Each constant is an independent formulation of one output over the input
tables registered as views under their own names; the tests compare the Spark
jobs with them.  The collection is gathered by :func:`oracle_queries`.
"""

from __future__ import annotations

from fleetline.plans import capacity_sql, package_sql, wages_sql


def oracle_queries() -> dict[str, str]:
    out = {}
    for module in (capacity_sql, package_sql, wages_sql):
        out.update(module.QUERIES)
    return out
