"""The command line runs named jobs and lists them."""

from __future__ import annotations

import pytest

from tailrisk import cli
from tailrisk.streaming.refresh import published_fact


def test_every_named_job_is_listed():
    jobs = cli.named_jobs()
    for name in ("var_fact", "current_var", "tail_quantiles", "unmatched_positions",
                 "ingest_rate_documents", "restate_late_corrections", "var_backtest"):
        assert name in jobs
    assert jobs["upsert_positions"].__module__.endswith("ingest_jobs")
    assert len(jobs) >= 50


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "current_var")
    assert cli.main(["run", "current_var", sf001, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() >= 1
    assert cli.main(["list"]) == 0
    assert "var_fact" in capsys.readouterr().out


def test_refresh_command_runs_the_chain(spark, tmp_path, capsys):
    import json

    # Made-up landed files for the test.
    rates, positions = tmp_path / "rates", tmp_path / "positions"
    rates.mkdir()
    positions.mkdir()
    day_ms = 86_400_000
    t0 = 1_735_689_600_000  # 2025-01-01 UTC
    bars = [{"t": t0 + i * day_ms, "c": 1.10 + 0.001 * (i % 3)} for i in range(6)]
    (rates / "EURUSD_a.json").write_text(json.dumps({"ticker": "C:EURUSD", "results": bars}))
    lines = [json.dumps({"date": f"2025-01-0{i + 1}", "currency_pair": "EURUSD", "desk": "spot",
                         "direction": "LONG", "position_size": 1000.0}) for i in range(6)]
    (positions / "2025-01-06_spot_positions.json").write_text("\n".join(lines) + "\n")
    warehouse = str(tmp_path / "warehouse")
    assert cli.main(["refresh", "--rates", str(rates), "--positions", str(positions),
                     "--warehouse", warehouse], spark=spark) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["rates"]["total_rows"] == 1 and counts["positions"]["total_rows"] == 6
    fact = published_fact(spark, warehouse)
    assert fact.count() == 6

    # Reports read the published fact, not the landed rows.
    report = named_report(spark, warehouse)
    assert {f.rsplit("/", 2)[-2] for f in report.inputFiles()} == {"fact"}
    output = str(tmp_path / "report")
    assert cli.main(["report", "current_var", warehouse, "--output", output], spark=spark) == 0
    assert spark.read.parquet(output).collect() == report.collect()
    with pytest.raises(SystemExit):
        cli.main(["report", "stale_pairs", warehouse], spark=spark)


def named_report(spark, warehouse):
    return cli.named_jobs()["current_var"](spark, "", fact=published_fact(spark, warehouse))
