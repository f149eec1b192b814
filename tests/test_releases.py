"""Tests for jobs that publish versions: nightly updates, model releases and stored advice."""

from datetime import date

import pytest

from strikewise.domain import EXAMPLE_KEY
from strikewise.plans import release, serving
from strikewise.sources import versions
from strikewise.sources.tables import read_input
from tests.markets import (
    generate_dirty_market,
    make_quote,
    make_request,
    build_worked_example,
)
from tests.support import (
    collect_by_key,
    run_sql_definition,
    write_tables,
)


def rebuild_expected_state(data_dir, market) -> dict:
    """Return the scored examples computed by the SQL definitions on a market's merged tables."""
    rows = run_sql_definition(
        "examples_after_deliveries", write_tables(data_dir, **market)
    )
    return collect_by_key(rows, *EXAMPLE_KEY)


@pytest.mark.parametrize(
    "damage, message",
    [
        ("node_no + 1 AS node_no", "lacks its root"),
        ("leaf_itm + 0.1 AS leaf_itm", "add up to 1"),
    ],
)
def test_promote_models_rejects_corrupt_forest(
    spark, worked_data, monkeypatch, damage, message
):
    nodes_df = read_input(spark, worked_data, "forest_nodes")
    corrupt_df = nodes_df.selectExpr(
        *(damage if damage.endswith(c) else c for c in nodes_df.columns)
    )
    monkeypatch.setattr(release, "fit_on_train", lambda *_: {})
    monkeypatch.setattr(release, "load_as_nodes", lambda *_: corrupt_df)
    with pytest.raises(ValueError, match=message):
        release.promote_models(spark, worked_data)


def test_advice_lookup_reads_only_the_requested_shard(spark, tmp_path):
    market = build_worked_example()
    advice_dir = tmp_path / "advice"
    market["option_chain"] += [
        make_quote(100 + n, symbol=f"OTHER{n}") for n in range(5)
    ]
    serving.store_advice(
        spark, write_tables(tmp_path / "market", **market), str(advice_dir)
    )
    shards = dict(
        spark.read.parquet(f"{advice_dir}/versions/1")
        .select("symbol", "shard")
        .collect()
    )
    other_shards = set(shards.values()) - {shards["ACME"]}
    for file in (
        f
        for shard in other_shards
        for f in advice_dir.glob(f"versions/1/shard={shard}/*.parquet")
    ):
        file.write_text("Deliberately corrupted: reading this would fail the job.")

    requests_dir = write_tables(
        tmp_path / "asked", requests=[make_request(1, "2022-01-01", 47.0)]
    )
    (response,) = serving.look_up_advice(spark, requests_dir, str(advice_dir)).collect()
    assert other_shards and response[:6] == (
        1,
        "ok",
        date(2022, 1, 3),
        60,
        "long_call",
        "ATM",
    )
