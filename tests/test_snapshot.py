"""Snapshot chunks and changes meet in the right order, whichever comes first, and after restarts."""

import pytest

from changelake.plans.common import BUS_TOPIC, SPEC
from changelake.plans.stream_jobs import run_with_snapshot
from changelake.sources.topic import TopicSource
from tests.helpers import envelope, records, report


def test_changes_beat_the_chunks_that_were_read_before_them(spark, workdir):
    read = []

    def chunk(name, position, rows, fail=False):
        def reader():
            if fail:
                raise RuntimeError("source is away")
            read.append(name)
            return position, spark.createDataFrame([tuple(r[n] for n in SPEC.names) for r in rows], SPEC.wire_schema())

        return reader

    # the source held reports 1 to 4 at offset 10; 2 was updated at 10, 3 deleted at 11, 4 moved at 12, 5 created at 13
    changes = [
        (0, 10, envelope("u", report(2, 7, 20, 1000))), (0, 11, envelope("d", None, before=report(3, 7, 0, 1000))),
        (0, 12, envelope("u", report(4, 8, 40, 1000))), (0, 13, envelope("c", report(5, 7, 50, 1000))),
    ]
    records(spark, changes).write.parquet(f"{workdir}/topic")
    source = TopicSource(path=f"{workdir}/topic", topics=(BUS_TOPIC,))
    early = chunk("early", 10, [report(k, 7, 0, 1000) for k in (1, 2, 3)])
    late = [report(4, 8, 40, 1000), report(5, 7, 50, 1000)]
    with pytest.raises(RuntimeError, match="away"):
        run_with_snapshot(spark, source, workdir, [early, chunk("late", 14, late, fail=True)])
    table = run_with_snapshot(spark, source, workdir, [early, chunk("late", 14, late)])
    assert sorted((r["record_id"], r["routeId"], r["kph"]) for r in table.collect()) == [(1, 7, 0), (2, 7, 20), (4, 8, 40), (5, 7, 50)]
    assert read == ["early", "late"]
