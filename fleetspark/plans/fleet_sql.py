"""Reference SQL fragments (DuckDB dialect) over the raw ``engine_cycles`` table.

They restate the cleaning, labelling, pruning and rolling-feature rules declaratively and are
used by the test suite to check the Spark jobs on whole tables.
"""

from __future__ import annotations

from fleetspark import schema as S

_MEASURE_COLS = ",\n      ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in S.MEASUREMENTS
)
_SENSOR_LIST = ", ".join(S.SENSORS)
_ORDER_COLS = ", ".join(f"{c} DESC" for c in S.MEASUREMENTS)

# Clean cycles (latest version per key, NaN as null), labels, long sensor table, kept sensors.
CLEAN_CYCLES_CTE = f"""
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, cycle
                                 ORDER BY received_at DESC, source_file DESC, line_no DESC, recorded_at DESC,
                                          {_ORDER_COLS}) AS rn
    FROM (SELECT unit_id, cycle,
            {_MEASURE_COLS},
            recorded_at, received_at, source_file, line_no
          FROM engine_cycles)) WHERE rn = 1
),
labelled AS (
  SELECT *, max(cycle) OVER (PARTITION BY unit_id) AS max_cycle,
         CAST(max(cycle) OVER (PARTITION BY unit_id) - cycle AS INTEGER) AS rul,
         CAST(max(cycle) OVER (PARTITION BY unit_id) - cycle <= {S.HORIZON} AS INTEGER) AS failure
  FROM clean
),
long AS (
  SELECT * FROM (SELECT unit_id, cycle, failure, {_SENSOR_LIST} FROM labelled)
  UNPIVOT INCLUDE NULLS (value FOR sensor IN ({_SENSOR_LIST}))
),
pruning AS (
  SELECT sensor, count(*) FILTER (WHERE value IS NULL) AS null_rows, var_samp(value) AS variance
  FROM long GROUP BY sensor
),
kept AS (
  SELECT sensor FROM pruning WHERE null_rows = 0 AND NOT coalesce(variance < {S.VARIANCE_THRESHOLD}, false)
),
kept_long AS (
  SELECT long.* FROM long JOIN kept USING (sensor)
),
feat_long AS (
  SELECT unit_id, cycle, failure, sensor,
         avg(value) OVER w AS roll_mean,
         coalesce(stddev_samp(value) OVER w, 0) AS roll_std
  FROM kept_long
  WINDOW w AS (PARTITION BY unit_id, sensor ORDER BY cycle ROWS BETWEEN {S.WINDOW - 1} PRECEDING AND CURRENT ROW)
),
feature_values AS (
  SELECT unit_id, cycle, 'cycle' AS feature, 0 AS position, CAST(cycle AS DOUBLE) AS value FROM labelled
  UNION ALL SELECT unit_id, cycle, 'op_setting_1', 1, op_setting_1 FROM labelled
  UNION ALL SELECT unit_id, cycle, 'op_setting_2', 2, op_setting_2 FROM labelled
  UNION ALL SELECT unit_id, cycle, 'op_setting_3', 3, op_setting_3 FROM labelled
  UNION ALL SELECT unit_id, cycle, 'roll_mean_' || sensor,
         3 + CAST(rank() OVER (PARTITION BY unit_id, cycle ORDER BY CAST(substr(sensor, 2) AS INTEGER)) AS INTEGER),
         roll_mean FROM feat_long
  UNION ALL SELECT unit_id, cycle, 'roll_std_' || sensor,
         3 + (SELECT count(*) FROM kept)
           + CAST(rank() OVER (PARTITION BY unit_id, cycle ORDER BY CAST(substr(sensor, 2) AS INTEGER)) AS INTEGER),
         roll_std FROM feat_long
)"""


def with_fleet(body: str, recursive: bool = False) -> str:
    """Prefix a query body with the shared clean-cycle CTEs."""
    return f"WITH {'RECURSIVE ' if recursive else ''}{CLEAN_CYCLES_CTE}\n{body}"
