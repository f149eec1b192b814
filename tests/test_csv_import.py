"""Tests for importing CSV files from disk. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from strikewise.plans import features
from strikewise.plans.imports import import_csv_files, load_chain_history
from strikewise.sources import csv_files, csv_records, vendor
from strikewise.sources.csv_files import Dialect, read_feed, read_parquet_feed
from tests.markets import WORKED_CHAIN_CSV
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    list_file_names,
    collect_rows,
    session_settings,
    count_shuffles,
)

JAN_5 = date(2021, 1, 5)


def write_files(directory, files: dict) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_import_produces_expected_features_and_is_idempotent(
    spark, worked_data, tmp_path
):
    header = [f"[{name}]" for name in vendor.CHAIN.headers.values()]
    lines = [
        [*header, "[C_DELTA]"],
        *([*line.split(","), "0.5"] for line in WORKED_CHAIN_CSV.split()),
    ]
    lines += [[*lines[1][:3], "1,204.5", *lines[1][4:]], lines[1][:5]]
    files = {
        "chain": "\n".join(", ".join(reversed(fields)) for fields in lines),
        "prices": "\ufeffDate,Adj Close,Close\r\n2021-12-31,1,999\r\n01/31/2022,1,100\r\n"
        "2022-02-04 00:00:00,1,104\r\n2022-03-04,null,null\r\nnull,1,1\r\n",
        "macro": ",".join(vendor.MACRO.headers.values())
        + "\n2021-12-01,1,1,1,1,1,1,1,1\n2021-12-31,2,#N/A,2,2,2,2,2,2\n",
    }
    paths = {name: f"{write_files(tmp_path, files)}/{name}" for name in files}
    data_dir = str(tmp_path / "data")
    report = import_csv_files(spark, data_dir, symbol="ACME", **paths).collect()
    assert report == [("chain", 12, 2, 0), ("prices", 4, 1, 0), ("macro", 2, 0, 0)]
    feature_rows = collect_rows(features.build_features(spark, data_dir))
    assert_same_rows(feature_rows, run_sql_definition("build_features", worked_data))

    output_files = list_file_names(tmp_path / "data")
    assert import_csv_files(spark, data_dir, symbol="ACME", **paths).collect() == report
    assert list_file_names(tmp_path / "data") == output_files
    for existing_dir in (data_dir, worked_data):
        with pytest.raises(FileExistsError):
            import_csv_files(spark, existing_dir, symbol="OTHER", **paths)


def test_every_line_is_loaded_or_rejected_with_a_reason(spark, tmp_path):
    lines = [
        "Date,Close,symbol",
        '2021-01-05,"7","A, ""B"""',
        "2021-01-05,1,204.5,A",
        "",
        "05.01.2021,3,A",
        '2021-01-05,4,"two\nlines"',
        '2021-01-05,"1,204.5",',
        "2021-01-05,9",
        '2021-01-05,5,"never closed',
        "2021-01-05,6,B",
    ]
    files = {"a": "\n".join(lines), "b": "Date,symbol\n2021-01-05,A", "c": "Date,Close"}
    result = read_feed(
        spark, write_files(tmp_path, files | {"symbol=X/d": ""}), vendor.PRICES
    )
    assert sorted(result.rows.drop("file_id").collect()) == [
        (1, 2, 'A, "B"', JAN_5, 7.0),
        (2, 6, "two\nlines", JAN_5, 4.0),
        (3, 8, "", JAN_5, None),
        (4, 11, "B", JAN_5, 6.0),
    ]
    assert {(r.path[-1], r.line_no, r.reason) for r in result.rejects.collect()} == {
        *(
            ("a", 3, "wrong_field_count"),
            ("a", 5, "no_date"),
            ("a", 9, "wrong_field_count"),
        ),
        ("a", 10, "open_quote"),
        *(
            ("b", None, "missing_columns"),
            ("c", None, "no_symbol"),
            ("d", None, "empty"),
        ),
    }


@pytest.mark.parametrize("split_bytes", [256, 10**6])
def test_multiline_records_match_csv_reader(spark, tmp_path, split_bytes):
    rng = random.Random(4)
    buffer = io.StringIO(newline="")
    fragments = ("\n", "\r\n", '"', ",", "x", "\\", '\n2021-01-05,1,"')
    symbols = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(150)]
    symbols[70] = "a note that is longer than a split\n" * 30
    buffer.write("Date,Close,symbol\n")
    for i, symbol in enumerate(symbols):
        csv.writer(buffer).writerow([JAN_5, i, symbol])
        # A quote inside an unquoted field is a literal and must not toggle the quoting state.
        buffer.write(f'{JAN_5},0,5" disks\n' if i % 40 == 0 else "")
    reader = csv.reader(io.StringIO(buffer.getvalue(), newline=""))
    expected = []
    next(reader)
    while (line_no := reader.line_num + 1) and (fields := next(reader, None)):
        expected.append(
            (len(expected) + 1, line_no, fields[2], JAN_5, float(fields[1]))
        )

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        result = read_feed(
            spark, write_files(tmp_path, {"a": buffer.getvalue()}), vendor.PRICES
        )
    assert sorted(result.rows.drop("file_id").collect()) == expected


def test_unclosed_quote_past_line_limit_rejects_only_its_own_line(spark, tmp_path):
    lines = [
        "Date,Close,symbol",
        f'{JAN_5},1,"cut off',
        *[f"{JAN_5},2,A"] * 3,
        f'{JAN_5},3,"B"',
    ]
    input_dir = write_files(tmp_path, {"a": "\n".join(lines)})
    result = read_feed(spark, input_dir, vendor.PRICES, Dialect(record_lines=4))
    assert sorted(row.line_no for row in result.rows.collect()) == [3, 4, 5, 6]
    assert result.rejects.select("line_no", "reason").collect() == [(2, "open_quote")]


def test_chain_history_keeps_undated_and_duplicate_records_with_notes(spark, tmp_path):
    header = ",".join(["note", "symbol", "quote_id", *vendor.CHAIN.headers])
    record = '"say ""hi""\r\nagain", A ,9007199254740993,junk,2021-01-05' + ",1" * 9
    history_dir = write_files(
        tmp_path / "in", {"a": "\n".join([header, record, record, "too,short"])}
    )
    quotes_df = load_chain_history(spark, str(tmp_path / "data"), history_dir)
    expected_values = (2**53 + 1, " A ", None, JAN_5, *[1.0] * 9, 'say "hi"\r\nagain')
    assert sorted(quotes_df.collect()) == [
        (1, 2, *expected_values),
        (2, 4, *expected_values),
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/data/quarantine/history")
    assert rejects_df.select("line_no", "reason").collect() == [
        (6, "wrong_field_count")
    ]
    with pytest.raises(FileExistsError):
        load_chain_history(spark, str(tmp_path / "data"), f"{history_dir}/other")


def test_rows_follow_file_and_line_order_across_splits_and_column_orders(
    spark, tmp_path
):
    files = {
        "symbol=0700/1.csv": "Date,Close\n2021-01-05,1\n",
        "symbol=0700/2.csv": "Close,Date\n"
        + "".join(f"{n},2021-01-05\n" for n in range(2, 900)),
        "symbol=A%2FB +/0.csv": "Open,Date,Close\n0,2021-01-05,900\n",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_feed(
            spark, write_files(tmp_path, files), vendor.PRICES
        ).rows.collect()
    assert sorted((row.row_no, row.close_price) for row in rows) == [
        (n, n) for n in range(1, 901)
    ]
    assert all(row.line_no == row.row_no for row in rows if 1 < row.row_no < 900)
    assert {row.symbol for row in rows} == {"0700", "A/B +"}


def test_date_formats_are_configurable(spark, tmp_path):
    days = ("5.1.2021", " 05.01.2021 ", "30.2.2021", "5.1.21", "5.1.0000", "2021-01-05")
    input_dir = write_files(
        tmp_path, {"a": "Date,Close\n" + "".join(f"{day},1\n" for day in days)}
    )
    result = read_feed(
        spark, input_dir, vendor.PRICES, Dialect(("d.M.yyyy",)), symbol="ACME"
    )
    assert [row.price_date for row in result.rows.collect()] == [JAN_5] * 2
    assert [row.reason for row in result.rejects.collect()] == ["no_date"] * 4


def test_reads_macro_feed_from_parquet(spark, tmp_path):
    columns = list(vendor.MACRO.headers.values())
    exprs = [
        "if(id = 0, DATE '2021-01-05', NULL) AS Date",
        *(f"1e-9 AS `{n}`" for n in columns[1:]),
    ]
    spark.range(2).selectExpr(*exprs).write.parquet(str(tmp_path / "sheet"))
    result = read_parquet_feed(spark, str(tmp_path / "sheet"), vendor.MACRO)
    assert result.rows.select("macro_date", "tb_yield_10y").collect() == [(JAN_5, 1e-9)]
    assert [row.reason for row in result.rejects.collect()] == ["no_date"]


@pytest.mark.parametrize("block_lines", [1, 3])
def test_handles_records_and_unclosed_quotes_across_blocks_without_shuffle(
    spark, tmp_path, block_lines
):
    lines = [
        "Date,Close,symbol",
        f'{JAN_5},1,"a',
        "",
        'b"',
        "short",
        f'{JAN_5},0,"cut off',
    ]
    lines += [
        *[f"{JAN_5},2,A"] * 3,
        f'{JAN_5},3,"B"',
        f'{JAN_5},4,"',
        '"',
        f'{JAN_5},0,"open',
    ]
    input_dir = write_files(tmp_path, {"a": "\n".join(lines)})
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_lines}
    ):
        result = read_feed(spark, input_dir, vendor.PRICES, Dialect(record_lines=4))
    assert count_shuffles(result.rows) == 0
    assert sorted(result.rows.select("row_no", "line_no", "symbol").collect()) == [
        *(
            (1, 2, "a\n\nb"),
            (2, 7, "A"),
            (3, 8, "A"),
            (4, 9, "A"),
            (5, 10, "B"),
            (6, 11, "\n"),
        )
    ]
    rejects = sorted(result.rejects.select("line_no", "reason").collect())
    assert rejects == [(5, "wrong_field_count"), (6, "open_quote"), (13, "open_quote")]


def test_whole_file_reads_of_many_small_files_match_line_based_reads(
    spark, tmp_path, monkeypatch
):
    body = f'Date,Close\r\n{JAN_5},"1"\n\né\n{JAN_5},"2\n"\n{JAN_5},3'
    files = {
        f"end{n}": body + suffix
        for n, suffix in enumerate(("", "\n", "\r", "\r\n", "\n\n", ',"'))
    }
    files |= {
        "marked": f"\ufeff{body}",
        "mark": "\ufeff",
        "none": "",
        "one": "\n",
        "two": "\n\n",
    }
    input_dir = write_files(tmp_path, files | {"large": body + f"\n{JAN_5},4" * 50})
    (tmp_path / "packed.gz").write_bytes(gzip.compress(body.encode()))
    (tmp_path / "latin").write_bytes(body.encode("latin-1"))
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 200)

    def read_with_threshold(file_count_threshold: int) -> list[list]:
        monkeypatch.setattr(csv_files, "MANY_FILES", file_count_threshold)
        result = read_feed(spark, input_dir, vendor.PRICES, symbol="ACME")
        return [sorted(df.collect(), key=repr) for df in result]

    line_based_result = read_with_threshold(100)
    assert (
        len(line_based_result[0]) == 79 and read_with_threshold(1) == line_based_result
    )
    scans = spark.read.text(input_dir, lineSep="\n"), spark.read.load(
        input_dir, "binaryFile"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        multi_block_files = (
            csv_records.read_blocks(*scans)
            .groupBy("path")
            .count()
            .filter("count > 1")
            .collect()
        )
    assert {row.path.rpartition("/")[2] for row in multi_block_files} == {
        "large",
        "packed.gz",
    }


def test_simple_blocks_are_flagged_and_fast_path_preserves_quote_boundaries(
    spark, tmp_path
):
    simple_blocks = [
        '0,"1",""\n"2",é',
        '"1"\r\n"2"\r',
        "a,b\n\nc",
        '""\n"",""',
        '""\n"a"\nb',
    ]
    complex_blocks = [
        '"a,b"',
        '"a""b"',
        '"a\nb"',
        'a,"open',
        '5" disks',
        ' "a"',
        '"a"b',
        '"a"\r,b',
    ]
    files = {
        str(n): f"header\n{text}"
        for n, text in enumerate(simple_blocks + complex_blocks)
    }
    blocks_df = csv_records.read_blocks(
        spark.read.text(write_files(tmp_path, files), lineSep="\n")
    )
    boundaries = (
        csv_records.quote_boundaries(blocks_df.text, flag)
        for flag in (blocks_df.is_simple, F.lit(False))
    )
    rows = blocks_df.select("text", "is_simple", *boundaries).collect()
    assert sorted(text[1:-1] for text, is_simple, *_ in rows if is_simple) == sorted(
        simple_blocks
    )
    assert len(rows) == len(files) and all(fast == full for *_, fast, full in rows)
