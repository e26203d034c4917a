"""Physical plans: ordered and per-key jobs never gather a whole table into one task, and use no Python."""

import pytest

from changelake.plans import capture_jobs, envelope_jobs, lake_jobs, topic_jobs

JOBS = {
    "fill_generated_columns": capture_jobs.fill_generated_columns,
    "check_constraints": capture_jobs.check_constraints,
    "latest_per_key": envelope_jobs.latest_per_key,
    "net_changes": envelope_jobs.net_changes,
    "late_change_report": envelope_jobs.late_change_report,
    "version_intervals": lake_jobs.version_intervals,
    "retain_versions": lake_jobs.retain_versions,
    "upsert": lake_jobs.upsert,
    "collapse_producer_retries": topic_jobs.collapse_producer_retries,
    "compact_change_log": topic_jobs.compact_change_log,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_single_task_stage_and_no_python(spark, data_root, name, capsys):
    JOBS[name](spark, f"{data_root}/sf0.001").explain()
    lines = capsys.readouterr().out.splitlines()
    plan = "\n".join(lines)
    # The only single-task step allowed is the carry over per-bucket summaries
    # (one row per bucket of a long ordered sequence), never over the rows.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_bucket" in lines[i + 1], lines[i + 1]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["version_intervals", "retain_versions"])
def test_version_history_takes_one_shuffle(spark, data_root, name, capsys):
    JOBS[name](spark, f"{data_root}/sf0.001").explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
