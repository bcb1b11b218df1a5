"""Plan checks: core reports stay in the JVM, never funnel through one
partition, and read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from accesslens import catalog
from conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

# Reports that need only the line text from the access-log table.
LINE_ONLY = [
    "provider_traffic_summary",
    "user_traffic_summary",
    "provider_traffic_rollup",
    "user_stripes",
    "provider_server_footprint",
    "server_ip_providers",
    "top_users_per_provider",
    "user_provider_rank",
    "hourly_provider_traffic",
    "daily_active_users",
    "user_provider_first_last_seen",
    "user_daily_traffic",
    "user_traffic_anomalies",
    "provider_cooccurrence",
    "provider_similarity",
    "approx_distinct_users",
    "approx_traffic_quantiles",
]
# Reports over the text table that need no location columns.
TEXT_LINE_ONLY = ["word_cooccurrence", "top_words", "approx_distinct_words"]
# A final merge in one partition is expected where each map task sends a
# bounded partial result: its best k rows, or one sketch.
BOUNDED_FINAL_MERGE = {"top_words", "approx_distinct_words"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LINE_ONLY + TEXT_LINE_ONLY)
def test_plan_is_jvm_only_pruned_and_parallel(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, tables(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan or name in BOUNDED_FINAL_MERGE
    assert "ReadSchema: struct<line:string>" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_partial_aggregation_before_shuffle(spark, data_root):
    plan = _plan(catalog.provider_traffic_summary(spark, tables(data_root, "sf0.001")))
    assert plan.index("partial_count") > plan.index("Exchange")  # partial below the exchange in the tree text


def test_top_k_per_group_limits_before_shuffle(spark, data_root):
    plan = _plan(catalog.top_users_per_provider(spark, tables(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
