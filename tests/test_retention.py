"""The retaining stream: the last commits read as they did, and nothing older is stored."""

import pytest

from changelake.plans.common import BUS_TOPIC, SPEC
from changelake.plans.stream_jobs import run_retaining
from changelake.sources.topic import TopicSource
from changelake.streaming.retention import read_as_of, read_commits
from tests.helpers import envelope, records, report


@pytest.mark.parametrize("commits", [2, 3])
def test_readable_commits_stay_as_they_were(spark, workdir, commits):
    batches = [
        [(1, 7, 10), (2, 7, 10), (3, 8, 10)],
        [(1, 7, 11), (1, 7, 12)],
        [],  # only rejects: no commit
        [(2, 7, 13), (1, 7, 14)],
        [(3, 8, 15), (4, 9, 15)],
        [(1, 7, 16)],
    ]
    state, after, offset = {}, [], 0
    source = TopicSource(path=f"{workdir}/topic", topics=(BUS_TOPIC,))
    for batch in batches:
        rows = [(0, offset + k, envelope("u", report(key, route, kph, 1000 - offset))) for k, (key, route, kph) in enumerate(batch)] or [(0, offset, "{")]
        records(spark, rows).write.mode("append").parquet(source.path)
        for k, (key, route, kph) in enumerate(batch):
            state = {**state, (route, key): (kph, offset + k)}
        after += [state] if batch else []
        offset += len(rows)
        versions = run_retaining(spark, source, workdir, commits)
        kept = read_commits(spark, f"{workdir}/table/commits")
        assert len(kept) == min(commits, len(after))
        for commit, want in zip(kept, after[-commits:], strict=True):
            got = {(r["routeId"], r["record_id"]): (r["kph"], r["seq"]) for r in read_as_of(spark, f"{workdir}/table", SPEC, commit["commit_id"]).collect()}
            assert got == want
    # only versions that a readable commit holds are left
    assert {(r["routeId"], r["record_id"], r["seq"]) for r in versions.collect()} == {(*k, v[1]) for s in after[-commits:] for k, v in s.items()}
    with pytest.raises(ValueError, match="not readable"):
        read_as_of(spark, f"{workdir}/table", SPEC, 1)
