"""Plan shapes: pattern constants reach the Parquet scan; profiles stay on the JVM."""

import re

import pytest

from tripleflow import session
from tripleflow.operators.rewrite import look_up
from tripleflow.plans import graph_queries, profiles
from tripleflow.terms import load_graph


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pattern_filters_reach_the_scan(spark, sf_small):
    text = plan_text(graph_queries.employees_in_sales(spark, sf_small))
    assert "PushedFilters: [IsNotNull(p), EqualTo(p,http://kg.example.org/def/memberOf)" in text \
        or "EqualTo(p,http://kg.example.org/def/memberOf)" in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(profiles.top_predicates(spark, sf_small))
    assert "ReadSchema: struct<s:string,p:string,o:string" in text


@pytest.mark.parametrize("job", [profiles.top_predicates, profiles.classes_in_use,
                                 profiles.orphans, profiles.two_cycles,
                                 profiles.full_text_search, profiles.typed_entities])
def test_profiles_have_no_python_or_nested_loops(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_graph_stats_only_pairs_single_rows(spark, sf_small):
    # The statistics row and the class-frequency map are each one global
    # aggregate; the only nested-loop join combines those two single rows.
    text = plan_text(profiles.graph_stats(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastNestedLoopJoin") == 1
    join_inputs = text.split("BroadcastNestedLoopJoin", 1)[1]
    assert join_inputs.count("HashAggregate(keys=[]") >= 2


def test_lookups_for_large_tables_take_more_tasks(spark, sf_small, monkeypatch):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, i int")
    table = spark.createDataFrame([(k, f"name {k}") for k in range(5)], "k int, name string")
    graph = load_graph(spark, sf_small)
    monkeypatch.setattr(session, "DISTINCT_TASK_BYTES", session.stored_bytes(graph) // 23)
    found = look_up(df, "k", table, broadcast_rows=0, task_rows=5, source=graph)
    assert len(re.findall(r"hashpartitioning\(k#\d+, _part#\d+, 23\), REPARTITION_BY_NUM", plan_text(found))) == 2
    assert sorted((r.i, r.k, r.name) for r in found.collect()) == [(i, i % 7, f"name {i % 7}" if i % 7 < 5 else None) for i in range(50)]


def test_checkpoints_have_no_stored_size(spark, sf_small):
    session.ensure_checkpoint_dir(spark)
    graph = load_graph(spark, sf_small)
    assert session.stored_bytes(graph) > 0 and session.stored_bytes(graph.checkpoint()) == 0
