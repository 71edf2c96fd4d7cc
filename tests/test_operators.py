"""Tests for the generic operators against brute force, with groups spanning many partitions."""

import math
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.compare import assert_rows
from tillvine.operators import joins
from tillvine.operators.hierarchy import with_roots
from tillvine.operators.joins import as_of_join, lookup, semi_join
from tillvine.operators.ordered import (
    accumulate,
    group_size,
    preceding,
    row_position,
    running,
)
from tillvine.session import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPS = ["hot"] * 6 + ["a", "b", None]


def test_accumulate_matches_native_window_functions(spark):
    rng = Random(1)
    values = [None, None, *range(-3, 4)]
    rows = [(rng.choice(GROUPS), row_id, rng.choice(values)) for row_id in range(600)]
    df = create_local_df(
        spark, [*rows, ("all null", 0, None)], "g string, no int, v bigint"
    )
    result_df = accumulate(
        df,
        ["g"],
        [F.desc("no")],
        total=running(F.sum, F.col("v")),
        lowest=running(F.min, F.col("v")),
        before=preceding(F.max, F.col("v")),
        position=row_position(),
        size=group_size(),
    )
    window = Window.partitionBy("g").orderBy(F.desc("no"))
    expected_df = df.select(
        "*",
        F.sum("v").over(window),
        F.min("v").over(window),
        F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("g")),
    )
    assert_rows(result_df, expected_df.collect())


def test_accumulate_distributes_single_group_across_partitions(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(20_000).withColumn("g", F.lit("hot"))
    numbered_df = accumulate(df, ["g"], ["id"], position=row_position())
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("position").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        < 1.5 * 20_000 / 32
    )
    assert numbered_df.filter(F.col("position") != F.col("id") + 1).isEmpty()


def test_lookup_uses_skew_join_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    result_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.sum("id")
    )
    assert result_df.collect()[0][0] == 90_000**2 + 10_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_semi_join_broadcasts_keys_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", limit)
    df = create_local_df(spark, list(enumerate(GROUPS)), "no int, g string")
    matched_df = semi_join(
        df, create_local_df(spark, [("a",), ("a",), ("z",), (None,)], "g string")
    )
    assert_rows(matched_df, [(6, "a"), (8, None)])
    matched_df.explain()
    assert join in capsys.readouterr().out


def test_as_of_join_selects_preferred_fact_at_or_before_row_time(spark):
    rng = Random(2)
    rows = [
        (rng.choice([*GROUPS, "lone"]), rng.randrange(12), row_id)
        for row_id in range(300)
    ]
    facts = [(rng.choice(GROUPS), rng.randrange(2, 12), seq) for seq in range(40)]
    joined_df = as_of_join(
        create_local_df(spark, rows * 2, "g string, asked int, no int"),
        create_local_df(spark, facts, "g string, known int, seq int"),
        ["g"],
        row_time="asked",
        fact_time="known",
        preference=-F.col("seq"),
        columns=["seq"],
    )
    expected = [
        (
            group,
            row_time,
            row_id,
            max((s for g, t, s in facts if g == group and t <= row_time), default=None),
        )
        for group, row_time, row_id in rows * 2
    ]
    assert_rows(joined_df, expected)


def test_as_of_join_deduplicates_facts_before_sorting(spark):
    df = create_local_df(spark, [("hot", 5)], "g string, time int")
    facts_df = spark.range(1000).withColumns(
        {"g": F.lit("hot"), "time": F.lit(3), "seq": F.lit(7)}
    )
    time_kwargs = {"row_time": "time", "fact_time": "time"}
    with patch.object(joins, "accumulate", wraps=accumulate) as accumulate_spy:
        joined_df = as_of_join(
            df, facts_df, ["g"], **time_kwargs, preference=F.col("seq"), columns=["seq"]
        )
    assert accumulate_spy.call_args.args[0].count() == 2
    assert_rows(joined_df, [("hot", 5, 7)])


def test_with_roots_resolves_long_chains_and_orphans(spark):
    edges = [
        (0, None),
        *((node_id, node_id - 1) for node_id in range(1, 300)),
        (1000, -1),
        (1001, 1000),
    ]
    expected = [
        (node_id, parent_id, node_id // 1000 * 1000, node_id % 1000)
        for node_id, parent_id in edges
    ]
    assert_rows(
        with_roots(create_local_df(spark, edges, "no int, up int"), "no", "up"),
        expected,
    )


def test_with_roots_raises_on_cycle(spark):
    edges_df = create_local_df(
        spark, [(0, None), (1, 0), (2, 3), (3, 2)], "no int, up int"
    )
    with pytest.raises(ValueError, match="cycle"):
        with_roots(edges_df, "no", "up")
