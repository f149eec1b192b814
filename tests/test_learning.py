"""Model tests on synthetic examples whose labels follow a known rule."""

import random
import re
import time
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from strikewise.domain import FEATURES
from strikewise.learning import groves, node_tables
from strikewise.learning.node_tables import StoredForests, check_forest_integrity
from strikewise.runtime import BROADCAST_BYTES, materialize, run_concurrently
from strikewise.sources.model_store import MODEL_SIGNATURE, load_models, save_models
from strikewise.sources.tables import SCHEMAS
from tests.markets import node
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    session_settings,
    get_values,
)

EXAMPLE_SCHEMA = (
    "strategy string, symbol string, quote_date date, split string, label int, "
    + (", ".join(f"{name} double" for name in FEATURES))
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build examples for two strategies with opposite label rules on `dte` and `gdp`.

    `m2` is constant and the remaining features are noise.
    """
    rng, rows = random.Random(6), []
    for i in range(900):
        values = {name: rng.uniform(-1, 1) for name in FEATURES} | {"m2": 1.0}
        label = -1 if values["dte"] < -0.3 else int(values["gdp"] > 0)
        day = date(2020, 1, 1) + timedelta(i)
        split = "train" if i < 700 else "test"
        for strategy, sign in (("long_call", 1), ("short_call", -1)):
            rows.append((strategy, "ACME", day, split, sign * label, *values.values()))
    return materialize(create_df(spark, rows, EXAMPLE_SCHEMA))


def held_out_accuracy(scored_df) -> float:
    correct = F.col("prediction").eqNullSafe(F.col("label")).cast("int")
    return scored_df.filter("split = 'test'").agg(F.avg(correct)).first()[0]


def test_load_models_rejects_mismatched_feature_order(spark, tmp_path, monkeypatch):
    save_models(spark, {}, str(tmp_path))
    monkeypatch.setitem(MODEL_SIGNATURE, "features", sorted(FEATURES))
    with pytest.raises(ValueError, match="other features"):
        load_models(spark, str(tmp_path))


def test_heap_budget_limits_concurrency_and_runs_oversized_tasks_alone(spark):
    def run_task(size):
        with budget.reserve(size, capacity=10):
            running.append(size)
            snapshots.append(list(running))
            time.sleep(0.3)
            running.remove(size)

    budget = groves.HeapBudget()
    running = []
    snapshots = []
    run_concurrently(spark, (partial(run_task, size) for size in (4, 4, 4, 25, 6, 6)))
    assert len(snapshots) == 6 and all(
        sum(sizes) <= 10 or sizes == [25] for sizes in snapshots
    )
    assert max(map(len, snapshots)) == 2


def test_blockwise_prediction_matches_broadcast_with_same_shuffle_count_at_any_depth(
    spark, planted, monkeypatch
):
    def build_forest(depth):
        nodes = [
            (
                node(strategy, node_no, *split, tree_no=tree_no)
                if node_no < 2**depth
                else node(
                    strategy,
                    node_no,
                    shares=rng.sample((0.0, 0.25, 0.75), 3),
                    tree_no=tree_no,
                )
            )
            for strategy in ("long_call", "long_put")
            for tree_no in range(6)
            for node_no in range(1, 2 ** (depth + 1) - tree_no % 2)
            for split in [(rng.choice(FEATURES), rng.uniform(-1, 1))]
        ]
        return create_df(
            spark, [tuple(row.values()) for row in nodes], SCHEMAS["forest_nodes"]
        )

    monkeypatch.setattr(node_tables, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(node_tables, "NODES_PER_BLOCK", 600)
    rng, operator_counts = random.Random(8), set()
    df = planted.withColumn("m1", F.expr("if(m1 > 0.9, NULL, m1)"))
    for nodes_df in (build_forest(1), build_forest(7)):
        with session_settings(spark, {BROADCAST_BYTES: "1000"}):
            blockwise_df = StoredForests(nodes_df).predict(df)
        plan = blockwise_df._jdf.queryExecution().simpleString()
        operator_counts.add(
            (
                len(re.findall("Exchange hash", plan)),
                plan.count("FlatMapCoGroupsInArrow"),
            )
        )
        assert_same_rows(
            collect_rows(blockwise_df),
            collect_rows(StoredForests(nodes_df).predict(df)),
        )
    assert len(operator_counts) == 1 and operator_counts.pop()[1] == 1


def test_forest_integrity_check_detects_each_corruption_type(spark):
    def build_stump(tree_no, feature="dte", threshold=1.0):
        leaves = [
            node("long_put", n, shares=(1.0, 0.0, 0.0), tree_no=tree_no) for n in (2, 3)
        ]
        return [node("long_put", 1, feature, threshold, tree_no=tree_no), *leaves]

    nodes = (
        build_stump(0)
        + build_stump(1)[1:]
        + build_stump(2)[:2]
        + build_stump(3, "delta")
        + build_stump(4, threshold=None)
    )
    nodes_df = create_df(
        spark, [tuple(row.values()) for row in nodes], SCHEMAS["forest_nodes"]
    )
    report = collect_by_key(check_forest_integrity(nodes_df), "strategy")
    assert get_values(report["long_put"], "trees", "nodes", "broken_trees") == (
        5,
        13,
        4,
    )
    assert get_values(report["long_call"], "trees", "nodes", "broken_trees") == (
        0,
        0,
        0,
    )
