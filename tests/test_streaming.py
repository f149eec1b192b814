"""Streaming output matches batch output regardless of ordering, batch boundaries or failures."""

import random

import pytest
from strikewise.operators.advice import build_advice_lookup
from strikewise.operators.features import FEATURE_TABLE_COLUMNS
from strikewise.runtime import union_all
from strikewise.sources import change_table
from strikewise.sources.model_store import load_models
from strikewise.sources.tables import read_input
from strikewise.streaming.quotes import (
    ChainIngest,
    LatestQuotes,
    SliceVolumes,
    stream_chain_ingest,
)
from strikewise.streaming.settlement import SOURCES, BucketSettlement
from tests.markets import generate_dirty_market, close, make_quote
from tests.support import (
    Crash,
    assert_same_rows,
    crash_on_write,
    run_sql_definition,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def shuffled_batches(tmp_path_factory):
    """Randomly split the dirty market into two batch directories, with an empty one in between."""
    rng = random.Random(5)
    tables = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_dirty_market().items()
    }
    halves = [
        {name: rows[start::2] for name, rows in tables.items()} for start in (0, 1)
    ]
    batches = [halves[0], {}, halves[1]]
    return [
        write_tables(tmp_path_factory.mktemp("batch"), **batch) for batch in batches
    ]


def process_each_twice(spark, job, batch_dirs, table):
    for batch_id, data_dir in enumerate(batch_dirs):
        for _ in range(2):
            job.process(read_input(spark, data_dir, table), batch_id)


@pytest.mark.parametrize(
    "job_class, result, definition",
    [
        (ChainIngest, ChainIngest.accounting, "stream_chain_ingest"),
        (LatestQuotes, LatestQuotes.read, "stream_latest_quotes"),
        (SliceVolumes, SliceVolumes.read, "stream_bucket_volumes"),
    ],
)
def test_handles_out_of_order_quotes_and_replayed_batches(
    spark, awkward_data, shuffled_batches, tmp_path, job_class, result, definition
):
    job = job_class(spark, str(tmp_path))
    process_each_twice(spark, job, shuffled_batches, "option_chain")
    assert_same_rows(
        collect_rows(result(job)), run_sql_definition(definition, awkward_data)
    )


def test_settlement_recovers_from_crash_between_table_commits(
    spark, awkward_data, shuffled_batches, tmp_path
):
    for batch_id, data_dir in enumerate(shuffled_batches):
        batch_df = union_all(read_input(spark, data_dir, table) for table in SOURCES)
        with crash_on_write(change_table, "write_marker", "days/log"), pytest.raises(
            Crash
        ):
            BucketSettlement(spark, str(tmp_path)).process(batch_df, batch_id)
        restarted_job = BucketSettlement(spark, str(tmp_path))
        restarted_job.process(batch_df, batch_id)
    assert_same_rows(
        collect_rows(restarted_job.read()),
        run_sql_definition("stream_settle_buckets", awkward_data),
    )


def test_settlement_reads_only_expiries_with_changed_prices(spark, tmp_path):
    def process_batch(batch_id, **tables):
        data_dir = write_tables(tmp_path / str(batch_id), **tables)
        job.process(
            union_all(read_input(spark, data_dir, table) for table in SOURCES), batch_id
        )

    job = BucketSettlement(spark, str(tmp_path))
    unchanged_price = close("2022-02-01", 50.0)
    chain = [make_quote(1), make_quote(2, dte=62.0, expire_date="2022-02-01")]
    process_batch(0, option_chain=chain, underlying_prices=[unchanged_price])
    (february_file,) = tmp_path.glob("legs/*/month=2022-02/*.parquet")
    february_file.write_text(
        "Deliberately corrupted: reading this would fail the batch."
    )
    process_batch(1, underlying_prices=[unchanged_price, close("2021-12-31", 150.0)])
    calls_df = (
        job.read().filter("side = 'call'").select("dte", "open_legs", "long_win_rate")
    )
    assert set(calls_df.collect()) == {(30, 0, 1), (62, 0, 0)}
