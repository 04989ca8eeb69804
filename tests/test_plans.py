"""Plan shape: filters reach the scan, no Python evaluation, no nested-loop joins."""

from __future__ import annotations

from natscope.operators.parsing import parse_fields, with_flow_columns
from natscope.plans import  report_jobs
from natscope.plans.defaults import Tables
from tests.conftest import data_root


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def folder() -> str:
    return str(data_root() / "sf0.001")


def test_reports_prune_columns_and_days(spark):
    plan = plan_of(report_jobs.top_protocols(spark, folder()))
    assert "EqualTo(log_date,2026-01-05)" in plan
    assert "ReadSchema: struct<protocol:string,log_date:date>" in plan


def test_typing_of_parsed_lines_is_compiled(spark, tmp_path):
    """Java interprets methods of more than 8,000 bytes for good."""
    lines = Tables(spark, folder()).raw_lines
    parse_fields(lines).write.parquet(str(tmp_path / "parsed"))
    plan = with_flow_columns(spark.read.parquet(str(tmp_path / "parsed")))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert stages.size() > 0
    assert all(0 < stages.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(stages.size()))
