"""File-to-file jobs and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from simkit.plans import similarity
from support import data_dir

RATINGS = "user_id long, item_id long, rating double"


def _upload(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)


def _good_lines():
    return [f"{u}\t{i}\t{(u + i) % 5 + 1}\t{u * 100 + i}" for u in range(15) for i in range(4)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark):
    plan = _plan(similarity.most_similar_items(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Users' lists are made by a shuffle and paired in place, so nothing is joined or broadcast.
    assert "hashpartitioning(user_id#" in plan
    assert "Join" not in plan and "BroadcastExchange" not in plan


def test_flagship_scan_is_pruned_and_filtered(spark):
    df = similarity.most_similar_items(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in _formatted(df)
    assert "IsNotNull(item_id)" in _formatted(df)
    assert "ts" not in text.split("ReadSchema")[-1][:80]


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
