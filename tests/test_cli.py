"""The command line runs the production branch to completion on a small made-up topic."""

from changelake.__main__ import main, parse_args
from changelake.sources.lake import read_table, stored_schema
from changelake.spec import BUS_REPORTS
from tests.helpers import envelope, records, report


def test_args_require_env():
    a = parse_args(["--env", "dev", "--topic", "t", "--topic-path", "/x"])
    assert a.env == "dev" and a.topic == ["t"]


def test_prod_branch_upserts(spark, workdir):
    records(spark, [(0, 1, envelope("c", report(1, 7, 10, 1000))), (0, 2, envelope("u", report(1, 7, 12, 1000)))]) \
        .write.parquet(f"{workdir}/topic")
    main(["--env", "prod", "--topic", "fleetcdc.transit.bus_status", "--topic-path", f"{workdir}/topic",
          "--table", f"{workdir}/table", "--checkpoint", f"{workdir}/ckpt", "--once"])
    rows = read_table(spark, f"{workdir}/table", stored_schema(BUS_REPORTS)).collect()
    assert [(r["record_id"], r["kph"], r["seq"]) for r in rows] == [(1, 12, 2)]
