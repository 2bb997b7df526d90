"""DuckDB reference SQL for the end-to-end pipeline runs."""

from lakerefine.trips.common_sql import (
    CLEAN_INITIAL_LOAD,
    CLEAN_WITH_DAMAGED,
    HAS_COMPLETE_KEY,
    DATE,
    TRIP_KEY,
    RAW_WITH_DAMAGED,
    RAW_WITH_UPDATES,
    deduped_batches_sql,
    dedupe_sql,
    marts,
    merged,
    valid,
)

BATCH_RUN_SQL = f"FROM {marts(CLEAN_WITH_DAMAGED)}"

BATCH_RUN_SECOND_DELIVERY_SQL = f"""
WITH computed AS {marts(valid(deduped_batches_sql("trip_updates", "1")), per="batch,")}
SELECT 'lake' AS place, mart, group_key, measure
FROM {merged("computed", "mart, group_key", "group_key IS NULL")}
UNION ALL
SELECT 'serving', mart, group_key, measure FROM computed WHERE batch = 1
"""

BATCH_REPLAY_SQL = f"""
SELECT layer, VendorID, count(*) AS rows_first,
       count(*) + count(*) FILTER (NOT {HAS_COMPLETE_KEY}) AS rows_second
FROM (
    SELECT 'bronze' AS layer, * FROM {dedupe_sql(RAW_WITH_DAMAGED)}
    UNION ALL SELECT 'silver', * FROM {CLEAN_WITH_DAMAGED}
)
GROUP BY ALL
"""

GATED_RUN_SQL = f"""
WITH bronze_gate AS (SELECT coalesce(bool_and({HAS_COMPLETE_KEY}), false) AS ok FROM raw_trips),
silver AS (FROM {CLEAN_INITIAL_LOAD} WHERE (FROM bronze_gate)),
gold AS {marts("silver")}
FROM gold
UNION ALL SELECT 'gate', 'bronze', ok::DOUBLE FROM bronze_gate
UNION ALL SELECT 'gate', 'silver', (EXISTS (FROM silver))::DOUBLE FROM bronze_gate WHERE ok
UNION ALL SELECT 'gate', 'gold', bool_and(coalesce(measure >= 0, false))::DOUBLE
          FROM gold WHERE mart = 'revenue_by_day' HAVING count(*) > 0
"""

GATED_RUN_RESTART_SQL = f"""
FROM {marts(CLEAN_INITIAL_LOAD)} WHERE (SELECT bool_and({HAS_COMPLETE_KEY}) FROM raw_trips)
"""


def _gated_marts_sql(deduped_batches: str) -> str:
    return f"""
    WITH arrived AS {deduped_batches},
    before_failure AS (
        FROM arrived
        WHERE batch < (SELECT coalesce(min(batch), 'inf') FROM arrived WHERE NOT {HAS_COMPLETE_KEY})
    )
    FROM {marts(merged(valid("before_failure")))}
    """


GATED_INCREMENTAL_RUNS_SQL = _gated_marts_sql(deduped_batches_sql("trip_updates"))

GATED_RESCAN_RUN_SQL = _gated_marts_sql(deduped_batches_sql(RAW_WITH_UPDATES, "1"))

_COMPLETE_BATCHES = (
    f"(FROM {deduped_batches_sql('trip_updates', '1')} WHERE {HAS_COMPLETE_KEY})"
)

BUCKETED_MERGE_RUN_SQL = _gated_marts_sql(_COMPLETE_BATCHES)

NEW_FILES_ONLY_RUNS_SQL = _gated_marts_sql(_COMPLETE_BATCHES)

GATE_BLOCKS_DOWNSTREAM_SQL = f"""
WITH arrived AS {deduped_batches_sql("damaged_trips", "1")},
seen AS (
    SELECT 1 AS run_no, * FROM arrived WHERE batch < 1 UNION ALL SELECT 2, * FROM arrived
),
runs AS (
    SELECT run_no, coalesce(bool_and({HAS_COMPLETE_KEY}) FILTER (batch IS NOT NULL), false) AS bronze_ok
    FROM (VALUES (1), (2)) AS numbers(run_no) LEFT JOIN seen USING (run_no) GROUP BY ALL
),
let_through AS (
    FROM seen
    WHERE batch < (SELECT coalesce(min(batch), 'inf') FROM arrived WHERE NOT {HAS_COMPLETE_KEY})
),
bronze AS {merged("seen", "run_no, " + TRIP_KEY)},
silver AS {merged(valid("let_through"), "run_no, " + TRIP_KEY)},
gold AS (SELECT run_no, {DATE}, sum(total_amount) AS revenue FROM silver GROUP BY ALL),
facts AS (
    SELECT run_no, bronze_ok,
           (SELECT count(*) FROM bronze WHERE run_no = runs.run_no) AS bronze_rows,
           (SELECT count(*) FROM silver WHERE run_no = runs.run_no) AS silver_rows,
           (SELECT count(*) FROM gold WHERE run_no = runs.run_no) AS gold_rows,
           (SELECT count(*) FROM gold WHERE run_no = runs.run_no AND revenue >= 0) AS good_days
    FROM runs
)
SELECT run_no, 'bronze' AS layer, if(bronze_ok, 'passed', 'failed') AS status,
       bronze_rows AS stored_rows
FROM facts
UNION ALL
SELECT run_no, 'silver', if(bronze_ok, if(silver_rows > 0, 'passed', 'failed'), 'skipped'),
       silver_rows
FROM facts
UNION ALL
SELECT run_no, 'gold',
       if(bronze_ok AND silver_rows > 0, if(good_days = gold_rows, 'passed', 'failed'), 'skipped'),
       gold_rows
FROM facts
"""

NULL_KEY_QUARANTINE_RUN_SQL = f"""
WITH bronze AS (FROM {dedupe_sql(RAW_WITH_DAMAGED)} WHERE {HAS_COMPLETE_KEY}), silver AS {valid("bronze")}
SELECT 'quarantine' AS table_name, count(*) AS row_count, sum(total_amount) AS revenue
FROM {RAW_WITH_DAMAGED} WHERE NOT {HAS_COMPLETE_KEY}
UNION ALL SELECT 'bronze', count(*), sum(total_amount) FROM bronze
UNION ALL SELECT 'silver', count(*), sum(total_amount) FROM silver
UNION ALL
SELECT 'revenue_by_day', count(DISTINCT tpep_pickup_datetime::DATE), sum(total_amount) FROM silver
"""
