"""Folders of landed files: each file is loaded once, also when the folder grows or a load is interrupted."""

from __future__ import annotations

import pytest
from natscope.sources.landing import read_landing

# A made-up log line.
LINE = ("Jan  5 10:00:{:02} router firewall,info forward: in:vlan1 out:wan, proto UDP, "
        "100.64.0.1:1000->8.8.8.8:443, NAT (100.64.0.1:1000->203.0.113.7:2000)->8.8.8.8:443, len 60")


def land(folder, second):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"20260105T1010{second:02}.log").write_text(LINE.format(second) + "\n")


def test_folders_are_listed_in_few_tasks(spark, tmp_path):
    sc, folders = spark.sparkContext, 8 * spark.sparkContext.defaultParallelism + 40
    for second in range(folders):
        land(tmp_path / f"landing/{second}", second % 60)
    sc.setJobGroup("listing", "list landed folders")
    try:
        lines = read_landing(spark, str(tmp_path / "landing"))
        lines.inputFiles()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert lines.count() == folders
