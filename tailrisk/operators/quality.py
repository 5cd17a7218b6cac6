"""Data-quality rules: named row predicates with a policy.

A rule holds when its predicate is true; a null predicate counts as a
violation. Policies:

- warn: count violations, keep every row;
- drop: remove violating rows;
- fail: refuse to publish when any row violates (checked by a separate action
  over the complete result, so the check cannot be pruned away).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is violated; nothing has been published."""

    def __init__(self, rule: str, violations: int, sample: list | None = None):
        self.rule = rule
        self.violations = violations
        self.sample = sample or []
        super().__init__(f"rule {rule!r} violated by {violations} row(s); "
                         f"first rows: {self.sample}")


def holds(predicate: Column) -> Column:
    """True only where the predicate is true (null is a violation)."""
    return F.coalesce(predicate, F.lit(False))


def expect_warn(df: DataFrame, rules: Rules, observation: Observation | str) -> DataFrame:
    """Keeps every row and counts each rule's violations as observed metrics.

    Works on batch and streaming frames; read the counts from the
    ``Observation`` after an action, or from a streaming query's progress.
    """
    metrics = [F.count_if(~holds(pred)).alias(name) for name, pred in rules.items()]
    metrics.append(F.count(F.lit(1)).alias("total_rows"))
    return df.observe(observation, *metrics)


def violation_counts(df: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """One row per rule: table_name, rule, violations, total_rows (one pass)."""
    aggs = [F.count_if(~holds(pred)).alias(f"v{i}") for i, pred in enumerate(rules.values())]
    counted = df.agg(*aggs, F.count(F.lit(1)).alias("total_rows"))
    pairs = ", ".join(f"'{name}', v{i}" for i, name in enumerate(rules))
    return counted.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rules)}, {pairs}) AS (rule, violations)",
        "total_rows",
    )


def expect_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows that satisfy every rule."""
    keep = None
    for pred in rules.values():
        cond = holds(pred)
        keep = cond if keep is None else keep & cond
    return df.where(keep)


def violating_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows that break at least one rule."""
    bad = None
    for pred in rules.values():
        cond = ~holds(pred)
        bad = cond if bad is None else bad | cond
    return df.where(bad)


def expect_fail(df: DataFrame, rules: Rules, sample_rows: int = 5) -> None:
    """Raises ``ExpectationFailed`` if any row breaks a rule.

    Runs one job over the complete frame; call it on a materialized result
    before publishing it.
    """
    aggs = [F.count_if(~holds(pred)).alias(name) for name, pred in rules.items()]
    counts = df.agg(*aggs).first()
    for name, pred in rules.items():
        n = counts[name] if counts is not None else 0
        if n:
            sample = [r.asDict() for r in df.where(~holds(pred)).limit(sample_rows).collect()]
            raise ExpectationFailed(name, int(n), sample)


def enforce_schema(df: DataFrame, schema: StructType,
                   comments: Mapping[str, str] | None = None) -> DataFrame:
    """Selects the declared columns, cast to their declared types, with
    column comments. Non-nullable fields are checked with
    ``not_null_rules(schema)`` as a fail rule, since a cast cannot refuse a
    null."""
    comments = comments or {}
    cols = []
    for field in schema.fields:
        meta = {"comment": comments[field.name]} if field.name in comments else None
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name, metadata=meta))
    return df.select(*cols)


def not_null_rules(schema: StructType) -> dict[str, Column]:
    """One fail rule per non-nullable field of ``schema``."""
    return {f"{f.name}_not_null": F.col(f.name).isNotNull()
            for f in schema.fields if not f.nullable}


def rate_ingest_rules() -> dict[str, Column]:
    """Not-null rules of raw rate documents (warn: rows are kept)."""
    return {
        "valid_ticker": F.col("ticker").isNotNull(),
        "valid_results": F.col("results").isNotNull(),
    }


def position_ingest_rules() -> dict[str, Column]:
    """Not-null rules of raw position rows (warn: rows are kept)."""
    return {
        "currency_pair_not_null": F.col("currency_pair").isNotNull(),
        "valid_position": F.col("position_size").isNotNull(),
    }
