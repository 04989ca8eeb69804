"""Repeated runs: what a second landing, a second export or a second audit run may change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from natscope.functions.text import drop_invalid_utf8
from natscope.operators.enrich import CatalogueOverlapError, validated_catalogue
from natscope.plans import audit_jobs, ingest_jobs, model_jobs
from tests.conftest import data_root

SMALL = str(data_root() / "sf0.001")
NOW = dt.datetime(2026, 1, 15, 12, tzinfo=dt.timezone.utc)


def test_a_second_landing_adds_and_the_same_one_replaces(spark, tmp_path):
    lines = spark.read.parquet(f"{SMALL}/raw_lines.parquet")
    files = sorted(r[0] for r in lines.select("landing_file").distinct().collect())
    middle = files[len(files) // 2]
    for name, part in (("first", f"landing_file < '{middle}'"), ("second", f"landing_file >= '{middle}'")):
        lines.where(part).write.parquet(str(tmp_path / name / "raw_lines.parquet"))
    store = str(tmp_path / "store")
    whole = ingest_jobs.ingest_batch(spark, SMALL).count()
    first = ingest_jobs.ingest_batch(spark, str(tmp_path / "first"), target_root=store).count()
    assert 0 < first < whole
    for _ in range(2):
        assert ingest_jobs.ingest_batch(spark, str(tmp_path / "second"), target_root=store).count() == whole


def test_audit_append_returns_only_its_own_rows(spark, tmp_path):
    runs = [audit_jobs.audit_append(spark, SMALL, NOW, audit_root=str(tmp_path / "audit")).count() for _ in range(2)]
    assert runs[0] == runs[1] > 0


def test_exports_of_the_same_second_are_kept_apart(spark, tmp_path):
    frames = [audit_jobs.export_csv(spark, SMALL, now=NOW, target_root=str(tmp_path)) for _ in range(2)]
    assert frames[0].count() == frames[1].count() > 0
    assert len(list((tmp_path / "exports").glob("*.csv"))) == 2


def test_retention_reports_by_default(spark):
    assert model_jobs.retention(spark, SMALL).count() == 0
    assert model_jobs.retention(spark, SMALL, days=20).count() > 0
    with pytest.raises(ValueError):
        model_jobs.retention(spark, SMALL, apply=True)


def test_adhoc_sql(spark):
    assert model_jobs.adhoc_sql(spark, SMALL).columns == ["ip", "log_date", "flows"]


@pytest.mark.parametrize("networks", [["10.0.0.0/8", "10.0.0.0/8"], ["10.0.0.0/8", "10.1.0.0/16"], ["10.0.0/8"]])
def test_faulty_catalogues_fail(spark, networks):
    rows = spark.createDataFrame([(n, 1, "org", "BR") for n in networks], "network string, asn long, org string, country string")
    with pytest.raises(CatalogueOverlapError):
        validated_catalogue(rows)


def test_repair_keeps_replacement_characters_of_the_line(spark):
    # Deliberately corrupted text, made up for this test.
    broken = spark.createDataFrame([(bytearray("a�b".encode() + b"\xff" + b"c"),)], "raw binary")
    text = broken.selectExpr("CAST(raw AS STRING) AS value").select(drop_invalid_utf8(F.col("value")))
    assert text.first()[0] == "a�bc"
