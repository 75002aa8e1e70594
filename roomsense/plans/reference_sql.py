"""SQL building blocks for DuckDB statements that restate query results.

The statements are written independently of the Spark plans (all-pairs
ranking instead of bucketed as-of, one window per room instead of chunked
lags) so that a match is evidence, not a tautology.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13)"
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _text_number(s: str) -> str:
    t = rf"regexp_replace({s}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN CAST({t} AS DOUBLE) END"


def numeric_sql(col: str) -> str:
    """Finite number of a JSON payload: number, true/false, or numeric string."""
    t = f"trim({col}, {_WS})"
    raw = (f"CASE WHEN regexp_full_match({t}, '{_JSON_NUMBER}') THEN CAST({t} AS DOUBLE) "
           f"WHEN {t} = 'true' THEN 1.0 WHEN {t} = 'false' THEN 0.0 "
           f"WHEN json_valid({col}) AND json_type({col}) = 'VARCHAR' "
           f"THEN {_text_number(f'json_extract_string({col}, ' + chr(39) + '$' + chr(39) + ')')} END")
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def member_sql(col: str) -> str:
    """Finite number held in an object's member ``value``."""
    kind = f"json_type({col}, '$.value')"
    s = f"json_extract_string({col}, '$.value')"
    raw = (f"CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN CASE "
           f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({s} AS DOUBLE) "
           f"WHEN {kind} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1.0 ELSE 0.0 END "
           f"WHEN {kind} = 'VARCHAR' THEN {_text_number(s)} END END")
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


VALUED_MEASUREMENTS = f"""
  m AS (SELECT measurement_id, device_id, type, datetime, value_json,
               {numeric_sql('value_json')} AS v, {member_sql('value_json')} AS vm
        FROM measurements WHERE datetime IS NOT NULL),
  rooms_ok AS (SELECT * FROM rooms WHERE start_measurements <= end_measurements)"""

ROOM_CO2 = """
  co2 AS (SELECT r.room_id, m.measurement_id, m.datetime, m.v AS co2_value
          FROM m JOIN rooms_ok r ON m.device_id = r.co2_device_uuid
           AND m.datetime BETWEEN r.start_measurements AND r.end_measurements
          WHERE m.type = 'co2' AND m.v IS NOT NULL)"""

ROOM_CAMERA = """
  cam AS (SELECT r.room_id, m.measurement_id, m.datetime, coalesce(m.v, m.vm) AS camera_value
          FROM m JOIN rooms_ok r ON m.device_id = r.camera_device_uuid
           AND m.datetime BETWEEN r.start_measurements AND r.end_measurements
          WHERE m.type = 'camera' AND coalesce(m.v, m.vm) IS NOT NULL)"""

NEAREST_CAMERA = """
  back AS (SELECT c.room_id, c.measurement_id, k.measurement_id AS kid, k.datetime AS kt,
                  k.camera_value,
                  row_number() OVER (PARTITION BY c.room_id, c.measurement_id
                                     ORDER BY k.datetime DESC, k.measurement_id DESC) AS rn
           FROM co2 c JOIN cam k ON k.room_id = c.room_id AND k.datetime <= c.datetime),
  fwd AS (SELECT c.room_id, c.measurement_id, k.measurement_id AS kid, k.datetime AS kt,
                 k.camera_value,
                 row_number() OVER (PARTITION BY c.room_id, c.measurement_id
                                    ORDER BY k.datetime, k.measurement_id) AS rn
          FROM co2 c JOIN cam k ON k.room_id = c.room_id AND k.datetime >= c.datetime),
  nearest AS (
    SELECT c.room_id, c.measurement_id, c.datetime, c.co2_value,
           CASE WHEN f.kid IS NULL OR (b.kid IS NOT NULL AND
                     epoch_us(c.datetime) - epoch_us(b.kt) <= epoch_us(f.kt) - epoch_us(c.datetime))
                THEN b.kid ELSE f.kid END AS camera_measurement_id,
           CASE WHEN f.kid IS NULL OR (b.kid IS NOT NULL AND
                     epoch_us(c.datetime) - epoch_us(b.kt) <= epoch_us(f.kt) - epoch_us(c.datetime))
                THEN b.kt ELSE f.kt END AS camera_datetime,
           CASE WHEN f.kid IS NULL OR (b.kid IS NOT NULL AND
                     epoch_us(c.datetime) - epoch_us(b.kt) <= epoch_us(f.kt) - epoch_us(c.datetime))
                THEN b.camera_value ELSE f.camera_value END AS camera_value
    FROM co2 c
    LEFT JOIN back b ON b.room_id = c.room_id AND b.measurement_id = c.measurement_id AND b.rn = 1
    LEFT JOIN fwd f ON f.room_id = c.room_id AND f.measurement_id = c.measurement_id AND f.rn = 1)"""


def lag_features(src: str, partition: str) -> str:
    """Changes over 3, 6, 30, 90 rows of ``src`` (columns incl. co2_value)."""
    over = f"OVER ({partition} ORDER BY datetime, measurement_id)"
    cols = []
    for k, n in [(3, "30s"), (6, "60s"), (30, "300s"), (90, "900s")]:
        cols.append(f"co2_value - lag(co2_value, {k}) {over} AS co2_change_{n}")
        cols.append(f"CASE WHEN lag(co2_value, {k}) {over} <> 0 THEN (co2_value - lag(co2_value, {k}) {over})"
                    f" / lag(co2_value, {k}) {over} END AS co2_change_{n}_rel")
    return f"SELECT *, row_number() {over} - 1 AS n, " + ", ".join(cols) + f" FROM {src}"


FEATURES = ("co2_value, m3, m2, co2_change_30s, co2_change_60s, co2_change_300s, co2_change_900s, "
            "co2_change_30s_rel, co2_change_60s_rel, co2_change_300s_rel, co2_change_900s_rel")
COMPLETE = ("n >= 90 AND co2_change_30s IS NOT NULL AND co2_change_60s IS NOT NULL AND "
            "co2_change_300s IS NOT NULL AND co2_change_900s IS NOT NULL AND "
            "co2_change_30s_rel IS NOT NULL AND co2_change_60s_rel IS NOT NULL AND "
            "co2_change_300s_rel IS NOT NULL AND co2_change_900s_rel IS NOT NULL")
