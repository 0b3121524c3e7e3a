"""Properties of the physical plans: built-in expressions only, pruned scans, few exchanges."""

import contextlib
import io
import re

import pytest

from marketflow.plans import batch
from tests.compare import assert_same_rows

BATCH_JOBS = [name for name in dir(batch) if not name.startswith("_") and callable(getattr(batch, name))
              and getattr(getattr(batch, name), "__module__", "") == batch.__name__]


@pytest.fixture(autouse=True)
def plans_before_storing(monkeypatch):
    """Jobs that store their result hand out the rows themselves, so that the tests see how these are computed."""
    monkeypatch.setattr(batch, "refreshed", lambda rows, name: rows)


def plan_text(frame, mode: str = "formatted") -> str:
    """The plan as ``explain`` prints it; after an action it is the final adaptive plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_in_plan(spark, sf_tiny, name):
    plan = plan_text(getattr(batch, name)(spark, sf_tiny))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_summary_reads_only_needed_columns_and_shuffles_twice(spark, sf_small):
    frame = batch.gold_trade_summary(spark, sf_small)
    frame.collect()
    plan = plan_text(frame)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("topic" not in s and "key:" not in s and "timestampType" not in s for s in schemas)
    final_tree = plan.split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final_tree
    assert 1 <= len(re.findall(r"\bExchange \(\d+\)", final_tree)) <= 2


def test_price_outliers_sort_only_needed_columns(spark, sf_tiny):
    plan = plan_text(batch.trade_price_outliers(spark, sf_tiny))
    kept = re.findall(r"max_by\(.*", plan)
    assert kept and not any(name in line for line in kept for name in ("event_type", "exchange", "best_bid", "side", "open"))


def test_price_outliers_get_more_tasks_for_a_larger_topic(spark, sf_tiny, monkeypatch):
    records = spark.read.parquet(f"{sf_tiny}/broker_records.parquet").count()
    monkeypatch.setattr(batch, "RECORDS_PER_TASK", records // 40)
    plan = plan_text(batch.trade_price_outliers(spark, sf_tiny))
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(product_id#\d+, start#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(tasks) == 2 and min(tasks) >= 40


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = batch.gold_ohlc_hourly(spark, sf_small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        many = batch.gold_ohlc_hourly(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(few, many, "bars")
