"""The command line lists the jobs and runs one."""

import os

from fareflow.__main__ import _job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == _job_names() and "window_metrics" in listed and "driver_recommendation" in listed


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["run", "latest_kpis", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_backfills_landed_files(spark, scratch):
    import datetime as dt

    from tests.messages import frame, payload, write_batch_file

    landed = os.path.join(scratch, "landed")
    for i, minute in enumerate((0, 1)):
        stamp = dt.datetime(2024, 1, 1, 0, minute, 30, tzinfo=dt.timezone.utc)
        write_batch_file(frame([payload(event_time=f"2024-01-01T00:0{minute}:10Z")], start_offset=i, broker_ts=stamp), landed, i)
    args = ["stream", "--landed", landed]
    for name in ("archive", "metrics", "checkpoints"):
        args += [f"--{name}", os.path.join(scratch, name)]
    assert main(args) == 0
    assert spark.read.parquet(os.path.join(scratch, "archive")).count() == 2
