"""Physical plans: lexicons are broadcast, no Python in the arc, no global windows."""

from __future__ import annotations

from lexiscope.jobs.common import Inputs
from lexiscope.operators import sentiment as sen


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_arc_plan(spark, sf001):
    i = Inputs(spark, sf001)
    arc = sen.sentiment_arc(i.tokens, i.scored("bing"), 2000)
    text = plan_text(arc)
    assert "BroadcastHashJoin" in text
    assert "BroadcastExchange" in text
    for slow in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert slow not in text


def test_scan_prunes_columns(spark, sf001):
    i = Inputs(spark, sf001)
    text = plan_text(i.words)
    assert "ReadSchema: struct<file:string,line_no:bigint,text:string>" in text


def test_large_lookup_falls_back_to_sort_merge(spark):
    from lexiscope.plans.joins import small_side

    tokens = spark.range(1000).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    small = plan_text(tokens.join(small_side(lookup, limit=100), "k"))
    large = plan_text(tokens.join(small_side(lookup, limit=10), "k"))
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large


def test_wide_lookup_falls_back_to_sort_merge(spark, monkeypatch):
    from lexiscope.plans import joins

    monkeypatch.setattr(joins, "BROADCAST_TEXT_LIMIT", 1000)
    tokens = spark.range(1000)
    wide = spark.range(2).selectExpr("id", "repeat('x', 600) AS text")
    assert "BroadcastHashJoin" in plan_text(tokens.join(joins.small_side(wide.drop("text")), "id"))
    assert "BroadcastHashJoin" not in plan_text(tokens.join(joins.small_side(wide), "id"))
