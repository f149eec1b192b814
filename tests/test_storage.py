"""Tests for the physical layout of stored tables."""

import pyarrow.parquet as pq

from strikewise.sources.storage import write_table


def test_tables_with_small_pages_use_zstd_compression(spark, tmp_path):
    assert (
        write_table(spark.range(9).coalesce(1), str(tmp_path), page_rows=2_000).count()
        == 9
    )
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
