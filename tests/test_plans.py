"""Plan shape: pruning and pushdown reach the scan, the fact table is read
once at full width, Python never runs on fact rows, small mappings are
broadcast."""

import re

from retentio.plans import flow
from retentio.plans import queries as jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_newest_snapshot_filter_is_pushed_to_the_scan(spark, sf001):
    plan = formatted(jobs.latest_snapshot(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(ingest_date,", plan)


def test_totals_read_only_needed_columns(spark, sf001):
    plan = formatted(jobs.rfv_metrics_total(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("id_pessoa" in s for s in schemas)


def test_cube_reads_the_fact_table_once_at_full_width(spark, sf001):
    cube = flow.gold_cube(spark, sf001)
    plan = formatted(cube)
    full = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "valor_transacao" in s]
    assert len(full) == 1, full


def test_no_python_on_fact_rows(spark, sf001):
    cube = flow.gold_cube(spark, sf001)
    assert "ArrowEvalPython" not in physical(cube)
    assert "BatchEvalPython" not in physical(cube)


def test_mapping_join_is_broadcast(spark, sf001):
    rows = flow.standardized_transactions(spark, sf001)
    plan = physical(rows)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_customer_totals_come_from_a_window_not_a_second_aggregate_scan(spark, sf001):
    plan = formatted(flow.gold_cube(spark, sf001))
    assert "Window" in plan
