"""Every job against its reference SQL, run by DuckDB over the same landed
tables: all jobs on the smallest tables, the core chain on the tables with
nulls, repeated rows and repeated keys (the ``odd`` folder, when present)."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import assert_same_rows
from tailrisk.plans import audit_jobs, ingest_jobs, report_jobs, risk_jobs


def _pairs():
    pairs = [("tail_quantiles_by_join", risk_jobs.tail_quantiles_by_join,
              risk_jobs.TAIL_QUANTILES_SQL)]
    for module in (risk_jobs, report_jobs, audit_jobs, ingest_jobs):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(module, job):
                    pairs.append((job, getattr(module, job), getattr(module, name)))
    for job in ("ingest_rate_documents", "ingest_position_files", "stage_rate_bars",
                "upsert_rate_bars", "upsert_positions", "export_daily_positions"):
        pairs.append((f"{job} (stream)", getattr(ingest_jobs, job),
                      getattr(audit_jobs, job.upper() + "_SQL")))
    return pairs


PAIRS = _pairs()
CORE = {"var_fact", "daily_returns", "tail_quantiles", "upsert_positions", "current_var",
        "var_delta", "unmatched_positions", "rate_restatements", "rescued_fields",
        "duplicate_position_rows", "ingest_file_summary"}


def test_every_job_has_reference_sql():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ignore=("processed_time",))


@pytest.mark.parametrize("name,job,sql", [p for p in PAIRS if p[0] in CORE],
                         ids=[p[0] for p in PAIRS if p[0] in CORE])
def test_core_jobs_on_odd_tables(spark, data_root, name, job, sql):
    odd = Path(data_root) / "odd"
    if not odd.exists():
        odd = Path(data_root).parent / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the test data")
    assert_same_rows(job(spark, str(odd)), sql, str(odd), ignore=("processed_time",))


@pytest.mark.parametrize("job", [risk_jobs.var_fact, risk_jobs.var_fact_desk_keyed,
                                 report_jobs.current_var],
                         ids=["var_fact", "var_fact_desk_keyed", "current_var"])
def test_headline_jobs_at_larger_scale(spark, sf01, job):
    sql = getattr(risk_jobs, job.__name__.upper() + "_SQL", None) or \
        getattr(report_jobs, job.__name__.upper() + "_SQL")
    assert_same_rows(job(spark, sf01), sql, sf01)
