import datetime
import json


from changelake.sources.topic import RECORD_SCHEMA
from changelake.spec import BUS_REPORTS

FIELDS = BUS_REPORTS.names


def report(record_id, route, kph, event_time, **kw):
    row = {n: None for n in FIELDS}
    row.update(record_id=record_id, id=1000 + record_id, routeId=route, kph=kph, event_time=event_time,
               secsSinceReport=1, lat=47.0, lon=7.0, predictable=1, directionId="d")
    row.update(kw)
    return row


def envelope(op, after=None, before=None, db="transit", table="bus_status"):
    return json.dumps({"schema": {"type": "struct"},
                       "payload": {"before": before, "after": after, "op": op,
                                   "source": {"db": db, "table": table, "ts_ms": 1}}})


def records(spark, rows, topic="fleetcdc.transit.bus_status"):
    """Records from (partition, offset, value text or None) tuples; key is the offset."""
    ts = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    data = [
        (str(o).encode(), None if v is None else v.encode(), topic, p, o, ts + datetime.timedelta(seconds=o), 0)
        for p, o, v in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())
