"""DuckDB reference queries for the expected output of the orders jobs."""

from lakerefine.quality.contract_sql import (
    HAS_ROWS_SQL,
    least,
    none_missing,
    report,
    unique,
)

LINEITEM_LAYERED_RUN_SQL = """
WITH bronze AS (
    FROM lineitem
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_extendedprice DESC NULLS LAST, l_partkey DESC NULLS LAST,
                 l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_discount DESC NULLS LAST,
                 l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST,
                 l_shipdate DESC NULLS LAST
    ) = 1
),
silver AS (
    FROM bronze
    WHERE l_quantity > 0 AND NOT isnan(l_quantity) AND l_extendedprice > 0
      AND NOT isnan(l_extendedprice) AND year(l_shipdate) BETWEEN 1996 AND 2000
)
SELECT 'revenue_by_day' AS mart, l_shipdate::DATE::VARCHAR AS group_key,
       sum(l_extendedprice) AS measure
FROM silver GROUP BY ALL
UNION ALL
SELECT 'revenue_by_supplier', l_suppkey::VARCHAR, sum(l_extendedprice) FROM silver GROUP BY ALL
UNION ALL
SELECT 'monthly_lines', month(l_shipdate)::VARCHAR, count(*) FROM silver GROUP BY ALL
"""

ORDERS_CONTRACT_CHECK_SQL = report(
    "orders",
    "orders",
    HAS_ROWS_SQL,
    none_missing("o_custkey"),
    none_missing("o_orderdate"),
    unique("o_orderkey"),
    unique("o_custkey", "o_orderdate"),
    least("o_totalprice", ">", 0),
)
