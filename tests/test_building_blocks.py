"""Tests comparing distributed ranks, quantiles, joins and grids with pure Python reference implementations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.functions.numbers import format_money
from farelane.operators import lookup
from tests.support import evaluate_column_function, get_physical_plan

few_examples_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
grouped_numbers_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "cold", None]), st.integers(-9, 9)),
    min_size=25,
)


def test_lookup_is_broadcast_only_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    small_lookup = lookup.Lookup.of(spark.range(10))
    assert small_lookup.is_small and "BroadcastHashJoin" in get_physical_plan(
        small_lookup.attach(spark.range(10**12), ["id"])
    )
    assert not lookup.Lookup.of(spark.range(11)).is_small
    assert not lookup.Lookup.of(
        spark.range(2).withColumn("text", F.lit("x" * 600))
    ).is_small
    one_wide_row = lookup.collect_if_small(
        spark.range(2).withColumn("text", F.repeat(F.lit("x"), F.col("id") * 600))
    )
    assert one_wide_row.to_pydict() == {"id": [0, 1], "text": ["", "x" * 600]}


def test_format_money_matches_python_formatting(spark):
    amounts = [0.0, 0.125, 0.375, 2.675, 999.995, 1234.5, -1234.567, 1e15]
    assert evaluate_column_function(spark, format_money, amounts, "double") == [
        f"${amount:,.2f}" for amount in amounts
    ]
