"""Tests for the physical plan properties that let jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from farelane.jobs.recommending import build_state
from farelane.plans import dashboard
from farelane.recommender.scoring import Recommender
from farelane.sources.tables import table
from tests.support import get_physical_plan, session_settings

AUTO_BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(dashboard.approx_price_quartiles(spark, small_dir))
    assert "ReadSchema: struct<flight_type:string,price:double>" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(flight_type\).*LessThanOrEqual\(price", plan
    )


def test_small_request_batch_filters_state_with_broadcast_semi_joins(
    spark, small_dir, output
):
    recommender = Recommender(build_state(table(spark, small_dir, "hotels"), output))
    with session_settings(spark, AUTO_BROADCAST_DISABLED_CONF):
        plan = get_physical_plan(
            recommender.answer(table(spark, small_dir, "place_requests"))
        )
    assert plan.count("BroadcastHashJoin LeftSemi") == 2


def test_recommending_for_all_users_shuffles_each_history_once(
    spark, small_dir, output
):
    recommender = Recommender(build_state(table(spark, small_dir, "hotels"), output))
    with session_settings(spark, AUTO_BROADCAST_DISABLED_CONF):
        operators = extract_operators(
            get_physical_plan(recommender.recommend(table(spark, small_dir, "users")))
        )
    assert operators.count("Exchange") == 2 and not any(
        "Join" in op or op == "Generate" for op in operators
    )
