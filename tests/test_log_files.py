"""Folders of text logs become typed tables, each file once."""

from __future__ import annotations

import datetime

from tidemark.streaming.log_files import lines_loaded, load_log_folders


def test_second_run_loads_only_new_files(spark, tmp_path):
    # made-up log lines
    logs, job_dir = tmp_path / "logs", str(tmp_path / "job")
    for feed in ("behavior", "receipt"):
        (logs / feed).mkdir(parents=True)
    (logs / "behavior" / "a.log").write_text("﻿1,2,3,pv,86400\n1,2,3,pv\n\n﻿ 1, 2,3,buy ,86401\r\n", newline="")
    (logs / "receipt" / "a.log").write_text("t1,card,99999999999999\n")
    job = load_log_folders(spark, str(logs), job_dir)
    day = datetime.date(1970, 1, 2)
    assert sorted(map(tuple, lines_loaded(job).collect())) == [
        ("behavior", "loaded", day, 2), ("behavior", "rejected", None, 2), ("receipt", "loaded", None, 1)]
    (logs / "behavior" / "b.log").write_text("7,8,9,pv,86402\n")
    for _ in range(2):
        job = load_log_folders(spark, str(logs), job_dir)
    assert job.emitted("behavior").where("batch > 0").drop("batch").collect() == [(7, 8, 9, "pv", 86402)]
    assert job.emitted("behavior").count() == 3
    assert sorted(r.line for r in job.emitted("rejected").collect()) == ["", "1,2,3,pv"]
