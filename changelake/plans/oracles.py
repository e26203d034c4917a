"""Expected results as SQL (DuckDB dialect): independent statements of what jobs return, used to test them.

Each statement reads the tables as views under their own names. The record
classification is written independently of the Spark code: DuckDB's JSON
functions type every field, so reasons and typed images are checked against
a second implementation.
"""

from __future__ import annotations

from changelake.spec import BUS_REPORTS

BUS = "fleetcdc.transit.bus_status"
INT_RANGE = "BETWEEN -2147483648 AND 2147483647"
BIGINT_RANGE = "BETWEEN -9223372036854775808 AND 9223372036854775807"


def _field_sql(img: str, name: str, wire: str) -> tuple[str, str]:
    """(typed value, broken flag) of one image field as DuckDB expressions over JSON column j."""
    p = f"'$.payload.{img}.\"{name}\"'"
    t = f"json_type(j, {p})"
    s = f"json_extract_string(j, {p})"
    num = f"TRY_CAST({s} AS HUGEINT)"
    if wire == "int":
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND {num} {INT_RANGE})"
        val = f"CAST({s} AS INTEGER)"
    elif wire in ("bigint", "millis"):
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND {num} {BIGINT_RANGE})"
        val = f"CAST({s} AS BIGINT)"
    elif wire == "double":
        ok = f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
        val = f"CAST({s} AS DOUBLE)"
    elif wire == "string":
        ok = f"({t} = 'VARCHAR')"
        val = s
    else:
        ok = f"(({t} IN ('BIGINT', 'UBIGINT') AND {num} IN (0, 1)) OR {t} = 'BOOLEAN')"
        val = f"CASE WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END ELSE CAST({s} AS INTEGER) END"
    present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
    return f"CASE WHEN {present} AND {ok} THEN {val} END", f"({present} AND NOT {ok})"


def classified_sql(topics: str = f"topic = '{BUS}'", where: str = "TRUE", table: str = "change_records") -> str:
    after_cols, before_cols, broken, flags, before_broken = [], [], [], [], []
    for f in BUS_REPORTS.fields:
        v, b = _field_sql("after", f.name, f.wire)
        after_cols.append(f"CASE WHEN after_obj THEN {v} END AS \"{f.name}\"")
        broken.append(f"(after_obj AND {b})")
        flags.append(f"(after_obj AND {b}) AS \"bad_{f.name}\"")
        bv, bb = _field_sql("before", f.name, f.wire)
        before_cols.append(f"CASE WHEN before_obj THEN {bv} END AS \"b_{f.name}\"")
        before_broken.append(f"(before_obj AND {bb})")
    return f"""
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
  FROM {table} WHERE {topics} AND {where}
),
js AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text,
         CASE WHEN octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM rec
),
env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', FALSE) AS is_obj,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', FALSE) AS is_env
  FROM js
),
img AS (
  SELECT *, CASE WHEN is_env THEN json_extract_string(j, '$.payload.op') END AS op,
         coalesce(is_env AND json_type(j, '$.payload.after') = 'OBJECT', FALSE) AS after_obj,
         coalesce(is_env AND json_type(j, '$.payload.before') = 'OBJECT', FALSE) AS before_obj
  FROM env
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, value_text, j, is_obj, is_env, op, after_obj, before_obj,
         {", ".join(after_cols)}, {", ".join(before_cols)}, {", ".join(flags)},
         ({" OR ".join(broken)}) AS bad, ({" OR ".join(before_broken)}) AS bad_before
  FROM img
),
classified AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'tombstone'
      WHEN octet_length(value) = 0 THEN 'empty'
      WHEN NOT is_obj THEN 'malformed'
      WHEN NOT is_env THEN 'no_payload'
      WHEN op = 'd' THEN 'delete'
      WHEN bad THEN 'bad_type'
      WHEN record_id IS NULL THEN 'null_key'
      WHEN "routeId" IS NULL THEN 'null_partition'
      WHEN event_time IS NULL THEN 'null_ordering'
    END AS reason
  FROM typed
)"""


COLS = ", ".join(f'"{n}"' for n in BUS_REPORTS.names)

REJECTED_RECORDS_SQL = f"""
WITH {classified_sql()}
SELECT topic, "partition", "offset", reason, value_text FROM classified WHERE reason IS NOT NULL
"""

NEWEST_IMAGE_PER_IDENTITY_SQL = f"""
WITH {classified_sql()}
SELECT {COLS}, "offset" AS seq FROM classified WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY event_time DESC, "offset" DESC) = 1
"""

CURRENT_LAKE_TABLE_SQL = f"""
SELECT {COLS}, seq, batch_id FROM lake_versions
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY batch_id DESC) = 1
"""

LAKE_TABLE_AS_OF_1230_SQL = f"""
SELECT {COLS}, seq, batch_id FROM lake_versions WHERE batch_id <= 1230
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY batch_id DESC) = 1
"""

LAKE_CHANGES_AFTER_1236_TO_1247_SQL = f"""
SELECT {COLS}, seq, batch_id FROM lake_versions WHERE batch_id > 1236 AND batch_id <= 1247
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY batch_id DESC) = 1
"""

VERSION_VALIDITY_SQL = """
WITH v AS (SELECT DISTINCT ON (batch_id, "routeId", record_id) * FROM lake_versions)
SELECT record_id, "routeId", batch_id, commit_time AS valid_from,
       lead(batch_id) OVER w AS next_batch_id, lead(commit_time) OVER w AS valid_to,
       lead(batch_id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY "routeId", record_id ORDER BY batch_id)
"""

MIRROR_WITHOUT_OLD_MARKERS_SQL = """
WITH oldest AS (
  SELECT min(batch_id) AS id FROM (SELECT DISTINCT batch_id FROM mirror_versions ORDER BY batch_id DESC LIMIT 2)
)
SELECT v.* FROM mirror_versions v, oldest o
WHERE NOT (v.deleted AND v.batch_id <= o.id)
  AND NOT EXISTS (
    SELECT 1 FROM mirror_versions n
    WHERE n."routeId" = v."routeId" AND n.record_id = v.record_id AND n.batch_id > v.batch_id AND n.batch_id <= o.id
  )
"""

RETAINED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (batch_id, "routeId", record_id) * FROM lake_versions),
oldest AS (SELECT min(batch_id) AS b FROM (SELECT DISTINCT batch_id FROM v ORDER BY batch_id DESC LIMIT 2)),
n AS (SELECT v.*, lead(batch_id) OVER (PARTITION BY "routeId", record_id ORDER BY batch_id) AS nxt FROM v)
SELECT batch_id, commit_time, record_key, partition_path, seq, record_id, id, "routeId", "directionId", predictable,
       "secsSinceReport", kph, heading, lat, lon, "leadingVehicleId", event_time
FROM n, oldest WHERE nxt IS NULL OR nxt > oldest.b
"""

TOPIC_PARTITION_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM r GROUP BY ALL
"""

ARRIVAL_UPSERT_SQL = f"""
WITH {classified_sql()},
batch AS (
  SELECT {COLS}, "offset" AS seq FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY event_time DESC, "offset" DESC) = 1
),
cur AS (
  SELECT {COLS}, seq FROM lake_versions
  QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY batch_id DESC) = 1
)
SELECT * FROM cur WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b."routeId" = cur."routeId" AND b.record_id = cur.record_id)
UNION ALL SELECT * FROM batch
"""

EVENT_TIME_UPSERT_SQL = f"""
WITH {classified_sql()},
cur AS (
  SELECT {COLS}, seq FROM lake_versions
  QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY batch_id DESC) = 1
),
allrows AS (SELECT {COLS}, "offset" AS seq FROM classified WHERE reason IS NULL UNION ALL SELECT * FROM cur)
SELECT * FROM allrows
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY event_time DESC, seq DESC) = 1
"""

MIRROR_STATE_SQL = f"""
WITH {classified_sql()},
ev AS (
  SELECT {COLS}, "offset" AS seq, "partition", FALSE AS del FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT {", ".join(f'"b_{n}"' for n in BUS_REPORTS.names)}, "offset", "partition", TRUE
  FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL
)
SELECT {COLS}, seq FROM ev
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, "partition" DESC) = 1 AND NOT del
"""

WHOLE_TRANSACTIONS_SQL = f"""
WITH {classified_sql("TRUE", table="transaction_records")},
ev AS (
  SELECT topic, {COLS}, "offset" AS seq, "partition", FALSE AS del, j FROM classified
  WHERE reason IS NULL AND topic <> 'fleetcdc.transaction'
  UNION ALL
  SELECT topic, {", ".join(f'"b_{n}"' for n in BUS_REPORTS.names)}, "offset", "partition", TRUE, j
  FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL AND topic <> 'fleetcdc.transaction'
),
tx AS (
  SELECT *, coalesce(json_type(j, '$.payload.transaction'), 'NULL') <> 'NULL' AS in_tx,
         json_extract_string(j, '$.payload.transaction.id') AS tx_id,
         json_extract_string(j, '$.payload.transaction.total_order') AS tx_order
  FROM ev
),
ended AS (
  SELECT DISTINCT json_extract_string(j, '$.payload.id') AS ended_id, CAST(json_extract_string(j, '$.payload.event_count') AS BIGINT) AS n
  FROM classified WHERE topic = 'fleetcdc.transaction' AND json_extract_string(j, '$.payload.status') = 'END'
),
whole AS (SELECT ended_id FROM ended JOIN tx ON tx_id = ended_id GROUP BY ended_id, n HAVING count(DISTINCT tx_order) = n)
SELECT string_split(topic, '.')[3] AS table_name, {COLS}, seq FROM tx
WHERE NOT in_tx OR tx_id IN (SELECT ended_id FROM whole)
QUALIFY row_number() OVER (PARTITION BY topic, record_id ORDER BY seq DESC, "partition" DESC) = 1 AND NOT del
"""

LAST_REPORT_OF_THE_VEHICLE_AHEAD_SQL = f"""
WITH m AS ({MIRROR_STATE_SQL}),
pairs AS (
  SELECT r.*, a.record_id AS ahead_record_id, r.event_time - a.event_time AS age_ms,
         2 * 6371000 * asin(sqrt(least(1, power(sin(radians(a.lat - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(a.lat)) * power(sin(radians(a.lon - r.lon) / 2), 2)))) AS distance_m
  FROM m r LEFT JOIN m a ON a.id = r."leadingVehicleId" AND a.id <> r.id AND a.event_time <= r.event_time
  WHERE r."leadingVehicleId" IS NOT NULL
)
SELECT record_id, "routeId", id, "leadingVehicleId", event_time, ahead_record_id, age_ms, distance_m FROM pairs
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY age_ms NULLS LAST, ahead_record_id DESC) = 1
"""

REPORTS_AND_SPEED_PER_ROUTE_AND_HOUR_SQL = f"""
WITH now AS ({CURRENT_LAKE_TABLE_SQL})
SELECT "routeId", event_time - event_time % 3600000 AS hour_start, count(*) AS reports, avg(kph) AS mean_kph
FROM now GROUP BY ALL
"""

REJECT_COUNTS_SQL = f"""
WITH {classified_sql()}
SELECT reason, count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

NET_CHANGE_PER_REPORT_SQL = f"""
WITH {classified_sql()},
ev AS (
  SELECT record_id, "routeId", op, "offset" FROM classified WHERE reason IS NULL AND op IN ('r', 'c', 'u')
  UNION ALL
  SELECT b_record_id, "b_routeId", 'd', "offset" FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL
),
g AS (
  SELECT record_id, arg_min(op, "offset") AS first_op, arg_max(op, "offset") AS last_op,
         arg_max("routeId", "offset") AS "routeId", count(*) FILTER (WHERE op IN ('c', 'u', 'd')) AS changes,
         max("offset") AS last_offset
  FROM ev GROUP BY record_id
)
SELECT record_id,
       CASE WHEN first_op = 'c' THEN 'c' WHEN last_op = 'd' THEN 'd' ELSE 'u' END AS net_op,
       "routeId", changes, last_offset
FROM g WHERE changes > 0 AND NOT (first_op = 'c' AND last_op = 'd')
"""

STATE_AT_2026_03_05_12_UTC_SQL = f"""
WITH {classified_sql(where="\"timestamp\" <= TIMESTAMPTZ '2026-03-05 12:00:00+00'")},
ev AS (
  SELECT {COLS}, "offset" AS seq, "partition", FALSE AS del FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT {", ".join(f'"b_{n}"' for n in BUS_REPORTS.names)}, "offset", "partition", TRUE
  FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL
)
SELECT {COLS}, seq FROM ev
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, "partition" DESC) = 1 AND NOT del
"""

LATEST_POSITION_PER_VEHICLE_SQL = f"""
WITH {classified_sql()}
SELECT id, record_id, "routeId", lat, lon, kph, heading, event_time FROM classified
WHERE reason IS NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, "offset" DESC, "partition" DESC) = 1
"""

INCOMING_COLS = '"id", "routeId", "directionId", predictable, "secsSinceReport", kph, heading, lat, lon, "leadingVehicleId"'

# Walks the incoming rows one by one with an auto-increment counter.
GENERATED_KEYS_SQL = f"""
WITH RECURSIVE ordered AS (
  SELECT row_number() OVER (ORDER BY row_seq) AS n, * FROM incoming_reports
),
walk(n, counter, assigned) AS (
  SELECT 0::BIGINT, (SELECT max(record_id) FROM bus_status)::BIGINT, NULL::BIGINT
  UNION ALL
  SELECT o.n,
         CASE WHEN o.record_id IS NULL THEN w.counter + 1 ELSE greatest(w.counter, o.record_id) END,
         CASE WHEN o.record_id IS NULL THEN w.counter + 1 ELSE o.record_id END
  FROM walk w JOIN ordered o ON o.n = w.n + 1
)
SELECT row_seq, assigned AS record_id, {INCOMING_COLS}, TIMESTAMP '2026-03-10 00:00:00' AS event_time
FROM walk JOIN ordered USING (n)
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH filled AS ({GENERATED_KEYS_SQL}),
v AS (
  SELECT row_seq, record_id, list_filter([
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN "routeId" IS NULL THEN 'null_routeId' END,
      CASE WHEN "secsSinceReport" IS NULL THEN 'null_secsSinceReport' END,
      CASE WHEN kph IS NULL THEN 'null_kph' END,
      CASE WHEN lat IS NULL THEN 'null_lat' END,
      CASE WHEN lon IS NULL THEN 'null_lon' END,
      CASE WHEN length("directionId") > 40 THEN 'directionId_too_long' END,
      CASE WHEN record_id IN (SELECT record_id FROM bus_status)
             OR EXISTS (SELECT 1 FROM filled e WHERE e.record_id = filled.record_id AND e.row_seq < filled.row_seq)
           THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM filled
)
SELECT row_seq, record_id, violations FROM v WHERE len(violations) > 0
"""

RECORD = 'key, value, topic, "partition", "offset", "timestamp", "timestampType"'

BUS_RECORDS_ONCE_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") {RECORD} FROM change_records WHERE topic = '{BUS}'
"""

RECORDS_ONCE_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") {RECORD} FROM change_records
"""

DECODED_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value_text FROM change_records
"""

BUS_SLICE_MARCH_4_TO_6_SQL = f"""
WITH r AS ({BUS_RECORDS_ONCE_SQL}),
s AS (SELECT "partition", min("offset") AS lo FROM r WHERE "timestamp" >= TIMESTAMPTZ '2026-03-04 00:00:00+00' GROUP BY 1),
e AS (SELECT "partition", min("offset") AS hi FROM r WHERE "timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00' GROUP BY 1)
SELECT {", ".join("r." + c.strip() for c in RECORD.split(","))}
FROM r JOIN s ON r."partition" = s."partition" LEFT JOIN e ON r."partition" = e."partition"
WHERE r."offset" >= s.lo AND (e.hi IS NULL OR r."offset" < e.hi)
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value FROM change_records),
l AS (
  SELECT *, lag("offset") OVER w AS po, lag(key) OVER w AS pk, lag(value) OVER w AS pv
  FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", po AS original_offset FROM l
WHERE po IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
"""

COMPACTED_BUS_LOG_SQL = f"""
WITH r AS ({BUS_RECORDS_ONCE_SQL})
SELECT decode(key) AS key_text, "partition", "offset", decode(value) AS value_text FROM r
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1 AND value IS NOT NULL
"""

HOURLY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records),
js AS (SELECT *, CASE WHEN octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM r),
k AS (
  SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
         CASE
           WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.op') = 'VARCHAR'
             THEN json_extract_string(j, '$.payload.op')
           WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.ddl') IS NOT NULL
                AND coalesce(json_type(j, '$.payload.op'), 'NULL') = 'NULL' THEN 'schema_change'
           WHEN value IS NULL THEN 'tombstone'
           ELSE 'invalid'
         END AS kind
  FROM js
)
SELECT topic, hour, kind, count(*) AS records FROM k GROUP BY ALL
"""

ROUTED_CHANGES_SQL = f"""
WITH {classified_sql(topics="TRUE")},
l AS (
  SELECT topic, "partition", "offset", op,
         'fleetcdc.' || json_extract_string(j, '$.payload.source.db') || '.' || json_extract_string(j, '$.payload.source.table') AS label,
         json_extract_string(j, '$.payload.source.db') AS db
  FROM classified WHERE is_env AND json_type(j, '$.payload.op') = 'VARCHAR'
)
SELECT topic, "partition", "offset", label, op FROM l
WHERE db IN ('transit') AND label IN ('fleetcdc.transit.bus_status', 'fleetcdc.transit.tram_status')
"""

LATE_CHANGES_PER_ROUTE_SQL = f"""
WITH {classified_sql()},
s AS (
  SELECT "routeId", event_time,
         max(event_time) OVER (PARTITION BY "partition", record_id ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM classified WHERE reason IS NULL
)
SELECT "routeId", count(*) AS late_images, max(seen - event_time) AS max_lateness_ms FROM s
WHERE seen > event_time GROUP BY 1
"""

BROKEN_FIELDS_SQL = f"""
WITH {classified_sql()},
f AS (
  SELECT "offset", unnest([{", ".join(f"CASE WHEN \"bad_{n}\" THEN '{n}' END" for n in BUS_REPORTS.names)}]) AS field
  FROM classified WHERE after_obj
)
SELECT field, count(*) AS records, min("offset") AS example_offset FROM f WHERE field IS NOT NULL GROUP BY field
"""

UNDECLARED_FIELDS_SQL = f"""
WITH {classified_sql()},
f AS (SELECT "timestamp", unnest(json_keys(j, '$.payload.after')) AS field FROM classified WHERE after_obj)
SELECT field, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen FROM f
WHERE field NOT IN ({", ".join(f"'{n}'" for n in BUS_REPORTS.names)}) GROUP BY field
"""

NAMES = BUS_REPORTS.names
OTHERS = [n for n in NAMES if n != "record_id"]


def _wire_struct(alias: str) -> str:
    parts = []
    for f in BUS_REPORTS.fields:
        c = f'{alias}."{f.name}"'
        if f.wire == "flag":
            c = f"CASE WHEN {c} THEN 1 WHEN NOT {c} THEN 0 END"
        elif f.wire == "millis":
            c = f"epoch_us({c}) // 1000"
        elif f.name == "record_id":
            c = f"CAST({c} AS INTEGER)"
        parts.append(f"'{f.name}': {c}")
    return f"CASE WHEN {alias}.record_id IS NULL THEN NULL ELSE {{{', '.join(parts)}}} END"


SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(o.record_id, n.record_id) AS record_id,
       CASE WHEN o.record_id IS NULL THEN 'c' WHEN n.record_id IS NULL THEN 'd' ELSE 'u' END AS op,
       {_wire_struct("o")} AS before, {_wire_struct("n")} AS after
FROM bus_status_earlier o FULL JOIN bus_status n ON o.record_id = n.record_id
WHERE o.record_id IS NULL OR n.record_id IS NULL OR {" OR ".join(f'o."{c}" IS DISTINCT FROM n."{c}"' for c in OTHERS)}
"""

WIRE_TYPED_SOURCE_SQL = f"""
SELECT {", ".join(f'"{n}"' if n not in ("predictable", "event_time") else ("CASE WHEN predictable THEN 1 WHEN NOT predictable THEN 0 END AS predictable" if n == "predictable" else "epoch_us(event_time) // 1000 AS event_time") for n in NAMES)}
FROM bus_status
"""

LOGICAL_TYPED_VERSIONS_SQL = f"""
SELECT DISTINCT ON (batch_id, "routeId", record_id) batch_id,
       {", ".join(f'"{n}"' if n not in ("predictable", "event_time") else ("CASE predictable WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS predictable" if n == "predictable" else "make_timestamp(event_time * 1000) AS event_time") for n in NAMES)}
FROM lake_versions
"""

LAKE_VERSUS_SOURCE_SQL = f"""
WITH lake AS (
  SELECT * FROM ({LOGICAL_TYPED_VERSIONS_SQL.replace("DISTINCT ON (batch_id, \"routeId\", record_id) batch_id,", "batch_id, seq,")}) l
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, seq DESC) = 1
),
j AS (
  SELECT coalesce(l.record_id, s.record_id) AS record_id, l.record_id IS NULL AS missing, s.record_id IS NULL AS extra,
         list_filter([{", ".join(f"CASE WHEN l.\"{c}\" IS DISTINCT FROM s.\"{c}\" THEN '{c}' END" for c in OTHERS)}],
                     lambda x: x IS NOT NULL) AS diffs
  FROM lake l FULL JOIN bus_status s ON l.record_id = s.record_id
)
SELECT record_id, CASE WHEN missing THEN 'missing' WHEN extra THEN 'extra' ELSE 'differs' END AS status,
       CASE WHEN missing OR extra THEN []::VARCHAR[] ELSE diffs END AS diff_columns
FROM j WHERE missing OR extra OR len(diffs) > 0
"""

MIRROR_UPSERT_SQL = f"""
WITH {classified_sql()},
cur AS (
  SELECT {COLS}, seq FROM lake_versions
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, seq DESC) = 1
),
ev AS (
  SELECT {COLS}, "offset" AS seq, "partition", FALSE AS del, 1 AS src FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT {", ".join(f'"b_{n}"' for n in NAMES)}, "offset", "partition", TRUE, 1
  FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL
  UNION ALL
  SELECT {COLS}, seq, NULL, FALSE, 0 FROM cur
)
SELECT {COLS}, seq FROM ev
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, src DESC, "partition" DESC NULLS LAST) = 1 AND NOT del
"""

POLICY_DISAGREEMENTS_SQL = f"""
WITH a AS ({ARRIVAL_UPSERT_SQL}), e AS ({EVENT_TIME_UPSERT_SQL})
SELECT coalesce(a."routeId", e."routeId") AS "routeId", coalesce(a.record_id, e.record_id) AS record_id,
       a.seq AS arrival_seq, e.seq AS event_time_seq, a.event_time AS arrival_event_time, e.event_time AS event_time_event_time
FROM a FULL JOIN e ON a."routeId" = e."routeId" AND a.record_id = e.record_id
WHERE a.seq IS DISTINCT FROM e.seq
"""

HOURLY_ARRIVAL_SQL = f"""
WITH {classified_sql()}
SELECT {COLS}, "offset" AS seq FROM classified WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id
                           ORDER BY floor(epoch("timestamp") / 3600) DESC, event_time DESC, "offset" DESC) = 1
"""

STAMPED_NEXT_COMMIT_SQL = f"""
WITH b AS ({NEWEST_IMAGE_PER_IDENTITY_SQL})
SELECT b.*, (SELECT max(batch_id) + 1 FROM lake_versions) AS batch_id, CAST(record_id AS VARCHAR) AS record_key,
       CAST("routeId" AS VARCHAR) AS partition_path
FROM b
"""

FROM_MARCH_5_SQL = f"""
WITH {classified_sql()},
starts AS (SELECT "partition", min("offset") AS lo FROM classified
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1)
SELECT {COLS}, c."offset" AS seq FROM classified c JOIN starts s ON c."partition" = s."partition"
WHERE c.reason IS NULL AND c."offset" >= s.lo
QUALIFY row_number() OVER (PARTITION BY "routeId", record_id ORDER BY event_time DESC, c."offset" DESC) = 1
"""

SNAPSHOT_THEN_MIRROR_SQL = f"""
WITH {classified_sql()},
snap AS (SELECT unnest({_wire_struct("e")}), -1::BIGINT AS seq, -1 AS "partition", FALSE AS del FROM bus_status_earlier e),
ev AS (
  SELECT * FROM snap
  UNION ALL
  SELECT {COLS}, "offset", "partition", FALSE FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT {", ".join(f'"b_{n}"' for n in NAMES)}, "offset", "partition", TRUE
  FROM classified WHERE reason = 'delete' AND b_record_id IS NOT NULL
)
SELECT {", ".join(f'CAST("{n}" AS BIGINT) AS record_id' if n == "record_id" else f'"{n}"' for n in NAMES)}, seq FROM ev
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, "partition" DESC) = 1 AND NOT del
"""

ROUTE_PARTITION_SUMMARY_SQL = f"""
WITH t AS ({NEWEST_IMAGE_PER_IDENTITY_SQL})
SELECT "routeId", count(*) AS rows, count(DISTINCT id) AS vehicles, min(event_time) AS min_event_time,
       max(event_time) AS max_event_time, count(*) / sum(count(*)) OVER () AS share
FROM t GROUP BY "routeId"
"""

REPORTS_IN_SEVERAL_ROUTES_SQL = f"""
WITH t AS ({NEWEST_IMAGE_PER_IDENTITY_SQL})
SELECT record_id, CAST(count(DISTINCT "routeId") AS INTEGER) AS route_count, list_sort(list(DISTINCT "routeId")) AS routes
FROM t GROUP BY record_id HAVING count(DISTINCT "routeId") >= 2
"""

ROUTES_100_TO_199_SQL = f"""
SELECT * FROM ({NEWEST_IMAGE_PER_IDENTITY_SQL}) t WHERE "routeId" BETWEEN 100 AND 199
"""

PER_TABLE_NEWEST_SQL = f"""
WITH {classified_sql(topics="topic IN ('fleetcdc.transit.bus_status', 'fleetcdc.transit.tram_status')")}
SELECT split_part(topic, '.', 3) AS table_name, {COLS}, "offset" AS seq FROM classified WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY topic, "routeId", record_id ORDER BY event_time DESC, "offset" DESC) = 1
"""

AFTER_IMAGE_COLUMNS_SQL = f"""
WITH {classified_sql()}
SELECT topic, "partition", "offset", {COLS} FROM classified
"""

ACCEPTED_INCOMING_SQL = f"""
WITH f AS ({GENERATED_KEYS_SQL}), v AS ({CONSTRAINT_VIOLATIONS_SQL})
SELECT f.* FROM f WHERE row_seq NOT IN (SELECT row_seq FROM v)
"""

VIOLATION_CODE_COUNTS_SQL = f"""
WITH v AS ({CONSTRAINT_VIOLATIONS_SQL})
SELECT code, count(*) AS rows FROM (SELECT unnest(violations) AS code FROM v) GROUP BY code
"""

def _image_struct(prefix: str, flag: str) -> str:
    fields = ", ".join(f"'{n}': \"{prefix}{n}\"" for n in NAMES)
    return f"CASE WHEN {flag} THEN {{{fields}}} END"


PARSED_ENVELOPES_SQL = f"""
WITH {classified_sql()}
SELECT topic, "partition", "offset", op,
       CASE WHEN is_env THEN json_extract_string(j, '$.payload.source.db') END AS source_db,
       CASE WHEN is_env THEN json_extract_string(j, '$.payload.source.table') END AS source_table,
       {_image_struct("b_", "before_obj")} AS before,
       {_image_struct("", "after_obj")} AS after,
       CASE WHEN (octet_length(value) > 0 AND NOT is_obj) OR bad OR bad_before THEN value_text END AS corrupt
FROM classified
"""

SNAPSHOT_RECORDS_SQL = f"""
SELECT 'fleetcdc.transit.bus_status' AS topic, record_id, 'r' AS op, {_wire_struct("s")} AS after FROM bus_status s
"""

SNAPSHOT_WITH_COMMITS_SQL = f"""
WITH old AS ({WIRE_TYPED_SOURCE_SQL.replace("bus_status", "bus_status_earlier")}), new AS ({WIRE_TYPED_SOURCE_SQL}),
same AS (SELECT record_id FROM (SELECT * FROM old INTERSECT SELECT * FROM new))
SELECT *, CASE WHEN record_id IN (SELECT record_id FROM same) THEN 1 ELSE 2 END AS commit_id FROM new
"""

CHANGES_PER_COMMIT_SQL = f"""
WITH commits AS (SELECT DISTINCT batch_id, record_id FROM mirror_versions),
live AS (
  SELECT batch_id, record_id, {_image_struct("", "TRUE")} AS image FROM mirror_versions WHERE NOT coalesce(deleted, FALSE)
  QUALIFY row_number() OVER (PARTITION BY batch_id, record_id ORDER BY seq DESC, "routeId" DESC) = 1
),
states AS (
  SELECT batch_id, record_id, lag(image) OVER (PARTITION BY record_id ORDER BY batch_id) AS before, image AS after
  FROM commits LEFT JOIN live USING (batch_id, record_id)
)
SELECT batch_id, record_id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END, before, after
FROM states WHERE before IS DISTINCT FROM after
"""

RUNS_ON_ONE_ROUTE_SQL = f"""
WITH reports AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, record_id) AS nth,
         row_number() OVER (PARTITION BY id, "routeId" ORDER BY event_time, record_id) AS nth_there
  FROM ({MIRROR_STATE_SQL}) WHERE id IS NOT NULL
),
runs AS (
  SELECT id, arg_min(record_id, nth) AS first_record_id, "routeId", min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reports, min(nth) AS nth
  FROM reports GROUP BY id, "routeId", nth - nth_there
)
SELECT * EXCLUDE (nth), lead("routeId") OVER (PARTITION BY id ORDER BY nth) FROM runs
"""

SOURCE_ROWS_THE_LAKE_HOLDS_SQL = f"""
WITH source AS (SELECT {COLS} FROM bus_status UNION ALL SELECT {COLS} FROM ({ACCEPTED_INCOMING_SQL}))
SELECT * FROM ({WIRE_TYPED_SOURCE_SQL.replace("bus_status", "source")})
WHERE event_time IS NOT NULL AND record_id BETWEEN -2147483648 AND 2147483647 AND isfinite(lat) AND isfinite(lon)
"""

ORACLES: dict[str, str] = {
    "quarantine_rejects": REJECTED_RECORDS_SQL,
    "latest_per_key": NEWEST_IMAGE_PER_IDENTITY_SQL,
    "stream_upsert": NEWEST_IMAGE_PER_IDENTITY_SQL,
    "read_current_table": CURRENT_LAKE_TABLE_SQL,
    "read_as_of_commit": LAKE_TABLE_AS_OF_1230_SQL,
    "changes_between_commits": LAKE_CHANGES_AFTER_1236_TO_1247_SQL,
    "version_intervals": VERSION_VALIDITY_SQL,
    "retain_versions": RETAINED_VERSIONS_SQL,
    "compact_lake_markers": MIRROR_WITHOUT_OLD_MARKERS_SQL,
    "offset_ranges": TOPIC_PARTITION_RANGES_SQL,
    "upsert": ARRIVAL_UPSERT_SQL,
    "stream_upsert_onto_table": ARRIVAL_UPSERT_SQL,
    "upsert_event_time": EVENT_TIME_UPSERT_SQL,
    "stream_upsert_event_time": EVENT_TIME_UPSERT_SQL,
    "stream_mirror": MIRROR_STATE_SQL,
    "vehicle_ahead_gaps": LAST_REPORT_OF_THE_VEHICLE_AHEAD_SQL,
    "resync_from_snapshot": SNAPSHOT_WITH_COMMITS_SQL,
    "stream_transactions": WHOLE_TRANSACTIONS_SQL,
    "refresh_route_summary": REPORTS_AND_SPEED_PER_ROUTE_AND_HOUR_SQL,
    "reject_summary": REJECT_COUNTS_SQL,
    "net_changes": NET_CHANGE_PER_REPORT_SQL,
    "state_as_of_timestamp": STATE_AT_2026_03_05_12_UTC_SQL,
    "latest_position_per_vehicle": LATEST_POSITION_PER_VEHICLE_SQL,
    "fill_generated_columns": GENERATED_KEYS_SQL,
    "check_constraints": CONSTRAINT_VIOLATIONS_SQL,
    "read_change_stream": BUS_RECORDS_ONCE_SQL,
    "dedupe_redelivered": RECORDS_ONCE_SQL,
    "decode_value": DECODED_VALUES_SQL,
    "read_offset_range": BUS_SLICE_MARCH_4_TO_6_SQL,
    "collapse_producer_retries": PRODUCER_RETRIES_SQL,
    "compact_change_log": COMPACTED_BUS_LOG_SQL,
    "change_volume_by_hour": HOURLY_VOLUME_SQL,
    "route_changes": ROUTED_CHANGES_SQL,
    "late_change_report": LATE_CHANGES_PER_ROUTE_SQL,
    "corrupt_field_report": BROKEN_FIELDS_SQL,
    "schema_drift_report": UNDECLARED_FIELDS_SQL,
    "diff_to_changes": SNAPSHOT_DIFF_SQL,
    "capture_table_diff": SNAPSHOT_DIFF_SQL,
    "convert_to_wire_types": WIRE_TYPED_SOURCE_SQL,
    "convert_from_wire_types": LOGICAL_TYPED_VERSIONS_SQL,
    "reconcile_lake_with_source": LAKE_VERSUS_SOURCE_SQL,
    "upsert_mirror": MIRROR_UPSERT_SQL,
    "policy_disagreements": POLICY_DISAGREEMENTS_SQL,
    "hourly_batch_upsert": HOURLY_ARRIVAL_SQL,
    "stamp_versions": STAMPED_NEXT_COMMIT_SQL,
    "start_from_offsets": FROM_MARCH_5_SQL,
    "snapshot_then_stream": SNAPSHOT_THEN_MIRROR_SQL,
    "table_partition_summary": ROUTE_PARTITION_SUMMARY_SQL,
    "partition_move_audit": REPORTS_IN_SEVERAL_ROUTES_SQL,
    "read_routes": ROUTES_100_TO_199_SQL,
    "multi_table_stream_upsert": PER_TABLE_NEWEST_SQL,
    "extract_after_image": AFTER_IMAGE_COLUMNS_SQL,
    "load_incoming_reports": ACCEPTED_INCOMING_SQL,
    "constraint_violation_summary": VIOLATION_CODE_COUNTS_SQL,
    "write_partitioned": ARRIVAL_UPSERT_SQL,
    "resume_from_checkpoint": NEWEST_IMAGE_PER_IDENTITY_SQL,
    "scheduled_catch_up": NEWEST_IMAGE_PER_IDENTITY_SQL,
    "recover_failed_commit": NEWEST_IMAGE_PER_IDENTITY_SQL,
    "lake_change_feed": CHANGES_PER_COMMIT_SQL,
    "vehicle_route_runs": RUNS_ON_ONE_ROUTE_SQL,
    "source_to_lake": SOURCE_ROWS_THE_LAKE_HOLDS_SQL,
    "parse_envelope": PARSED_ENVELOPES_SQL,
    "initial_snapshot_capture": SNAPSHOT_RECORDS_SQL,
}
