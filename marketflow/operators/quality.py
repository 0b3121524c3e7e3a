"""Quality rules ("expectations") with a warn, drop or fail action.

A rule is a named SQL predicate.  A row violates it when the predicate is false or
NULL.  All rules judge every parsed row; fail beats drop.  Counting goes through
``observe`` (per micro-batch in ``StreamingQueryProgress.observedMetrics``), and the
drop and fail decisions sit in one ``CASE`` inside one filter, so a fail rule can
neither be pruned away nor be skipped by an earlier drop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str

    def ok(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


TRADE_RULES = (
    Rule("unique_trade", "trade_id IS NOT NULL", FAIL),
    Rule("product_not_null", "product_id IS NOT NULL", DROP),
    Rule("price_not_null", "price IS NOT NULL", DROP),
    Rule("size_value", "size > 0", DROP),
    Rule("side_value", "side IN ('SELL', 'BUY')", WARN),
)

CANDLE_RULES = (
    Rule("open_valid", "open IS NOT NULL", WARN),
    Rule("close_valid", "close IS NOT NULL", WARN),
    Rule("high_valid", "high IS NOT NULL", WARN),
    Rule("low_valid", "low IS NOT NULL", WARN),
)

PRODUCT_RULES = (
    Rule("product_id not null", "product_id IS NOT NULL", WARN),
    Rule("price_greater_than_zero", "price > 0", FAIL),
)

RULES_BY_TABLE = {"trades": TRADE_RULES, "candles": CANDLE_RULES, "products": PRODUCT_RULES}


class ExpectationFailed(RuntimeError):
    """Raised (inside Spark, through ``raise_error``) when a fail rule is violated."""


def violation_counts(rules: tuple[Rule, ...]) -> list[Column]:
    return [F.count_if(~rule.ok()).alias(rule.name) for rule in rules]


def enforce(rows: DataFrame, rules: tuple[Rule, ...], observe_as: str | None = None) -> DataFrame:
    """Counts violations (optionally), fails on any fail rule and removes drop violations."""
    if observe_as is not None:
        rows = rows.observe(observe_as, F.count(F.lit(1)).alias("rows"), *violation_counts(rules))
    fails = [r for r in rules if r.action == FAIL]
    drops = [r for r in rules if r.action == DROP]
    keep: Column = F.lit(True)
    for rule in drops:
        keep = keep & rule.ok()
    if not fails and not drops:
        return rows
    decision = keep
    for rule in reversed(fails):
        decision = F.when(~rule.ok(), F.raise_error(F.lit(
            f"expectation {rule.name!r} failed: {rule.predicate}")).cast("boolean")).otherwise(decision)
    return rows.where(decision)


def rule_report(rows: DataFrame, table_name: str, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per rule: table_name, rule, action, violations and the table's row count."""
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), *violation_counts(rules))
    stack = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"`{r.name}`").alias("violations"))
        for r in rules]))
    return counts.select(F.lit(table_name).alias("table_name"), stack.alias("r"), "rows").select(
        "table_name", "r.rule", "r.action", "r.violations", "rows")
