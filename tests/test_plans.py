"""Physical plans: no Python in the hot path, no Cartesian products, filters
and column pruning reach the scans, and the chain shuffles only where it
must."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tailrisk.operators import risk, series
from tailrisk.plans import audit_jobs, report_jobs
from tailrisk.plans.risk_jobs import fact_inputs
from tailrisk.sources import tables


def _plan(df) -> str:
    """The formatted physical plan (full scan schemas and pushed filters)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def fact_plan(spark, sf001):
    bars, positions, _ = fact_inputs(tables.rate_responses(spark, sf001),
                                     tables.position_rows(spark, sf001))
    fact = risk.var_fact(positions, series.daily_returns(bars))
    return _plan(fact)


def test_no_python_or_cartesian(fact_plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in fact_plan


def test_start_date_reaches_the_position_scan(fact_plan):
    scans = fact_plan.split("Scan parquet")
    position_scans = [s for s in scans if "position_rows" in s.split("\n\n")[0]]
    assert position_scans
    assert all("GreaterThanOrEqual(date" in s.split("\n\n")[0] for s in position_scans)


def test_scans_read_only_needed_columns(fact_plan):
    schemas = re.findall(r"ReadSchema: (struct<.*>)", fact_plan)
    position_schema = [s for s in schemas if "position_size" in s]
    assert position_schema and all("generated_at" not in s and "rescued_data" not in s
                                   for s in position_schema)
    rate_schema = [s for s in schemas if "results" in s]
    assert rate_schema and all("array<struct<c:double,t:bigint>>" in s for s in rate_schema)


def test_upsert_combines_before_the_shuffle(fact_plan):
    assert "partial_max" in fact_plan


def test_audits_and_reports_have_no_cartesian(spark, sf001):
    for job in (audit_jobs.unmatched_positions, audit_jobs.stale_pairs,
                audit_jobs.fetch_ranges, audit_jobs.unlisted_position_pairs,
                report_jobs.current_var, report_jobs.stress_scenario):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, \
            job.__name__


@pytest.mark.parametrize("job", [
    audit_jobs.rate_high_water_mark, audit_jobs.fetch_ranges, audit_jobs.fetch_ranges_per_pair,
    audit_jobs.stale_pairs, audit_jobs.instruments_without_bars, audit_jobs.backfill_ranges],
    ids=lambda job: job.__name__)
def test_jobs_on_bar_dates_read_no_other_bar_field(spark, sf001, job):
    read = re.findall(r"ReadSchema: (struct<.*results.*>)", _plan(job(spark, sf001)))
    assert read and set(read) == {"struct<ticker:string,results:array<struct<t:bigint>>>"}


@pytest.mark.parametrize("job", [
    audit_jobs.cross_pair_positions, audit_jobs.invalid_directions, audit_jobs.suspect_position_sizes,
    audit_jobs.oversized_positions, audit_jobs.unmatched_positions], ids=lambda job: job.__name__)
def test_position_audits_leave_rescued_texts_unread(spark, sf001, job):
    assert "rescued_data" not in _plan(job(spark, sf001))


def test_duplicate_rows_are_dealt_once_and_before_they_are_counted(spark, sf001):
    tree = _plan(audit_jobs.duplicate_position_rows(spark, sf001)).split("\n\n")[0]
    assert re.findall(r"(HashAggregate|SortAggregate|Exchange) \(", tree) == ["HashAggregate", "HashAggregate", "Exchange"]
