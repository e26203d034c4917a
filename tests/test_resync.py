"""A resync rewrites only ranges that differ."""

import dataclasses
import pathlib

from changelake.operators.resync import resync, synced_schema
from changelake.sources.lake import read_table
from changelake.spec import BUS_REPORTS
from tests.helpers import report

SPEC = dataclasses.replace(BUS_REPORTS, keys_per_range=10)


def test_resync_leaves_equal_ranges_alone(spark, workdir):
    table = f"{workdir}/table"
    frame = lambda rows: spark.createDataFrame([tuple(r[n] for n in SPEC.names) for r in rows.values()], SPEC.wire_schema())
    files = lambda: {(str(p.parent.relative_to(table)), p.name) for p in pathlib.Path(table).rglob("*.parquet")}
    stored = lambda: {r["record_id"]: (r["routeId"], r["kph"], r["commit_id"]) for r in read_table(spark, table, synced_schema(SPEC)).collect()}
    rows = {k: report(k, 7 if k < 40 else 8, 10, 1000) for k in range(50)}
    resync(spark, table, frame(rows), SPEC, 1)
    assert stored() == {k: (r["routeId"], 10, 1) for k, r in rows.items()}
    before = files()
    fresh = {k: r for k, r in rows.items() if not 40 <= k < 50 and k != 3}  # route 8 is gone, and report 3
    fresh |= {11: report(11, 7, None, 1000), 25: report(25, 9, 10, 1000), 60: report(60, 7, 1, 1000)}
    resync(spark, table, frame(fresh), SPEC, 2)
    assert stored() == {k: (r["routeId"], r["kph"], 2 if k in (11, 25, 60) else 1) for k, r in fresh.items()}
    after = files()
    assert {f for f, _ in before ^ after} == {"routeId=7/_range=0", "routeId=7/_range=1", "routeId=7/_range=2", "routeId=7/_range=6", "routeId=8/_range=4", "routeId=9/_range=2"}
    resync(spark, table, frame(fresh), SPEC, 3)
    assert files() == after
