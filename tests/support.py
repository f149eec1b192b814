"""Test helpers for building small inputs, comparing results and injecting failures."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from strikewise import definitions
from strikewise.sources.tables import SCHEMAS, input_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, **tables) -> str:
    """Write tables of row dicts as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), _arrow_schema(schema_ddl))
        pq.write_table(table, input_path(data_dir, name))
    return str(data_dir)


def create_df(spark, rows, schema_ddl: str):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = _arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    columns = (column.split() for column in schema_ddl.split(","))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])


def list_file_names(directory) -> set:
    """List paths recursively. Spark never reuses file names, so a rewrite changes the result."""
    paths = set(directory.rglob("*"))
    assert paths
    return paths


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def count_scanned_rows(executed_df) -> int:
    """Return the rows read by a collected DataFrame's file scans, according to Spark metrics."""
    return _sum_metric(executed_df, "FileSourceScanExec", "numOutputRows")


def count_shuffled_rows(executed_df) -> int:
    """Return the number of shuffle records written by a collected DataFrame."""
    return _sum_metric(executed_df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_shuffles(df) -> int:
    """Count the shuffles in the physical plan. The DataFrame must not have been executed yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


def _sum_metric(executed_df, operator: str, metric: str) -> int:
    def sum_subtree(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    total = sum_subtree(executed_df._jdf.queryExecution().executedPlan())
    assert total > 0
    return total


def run_concurrently(jobs: dict) -> dict:
    """Return a future of each job's rows. Small jobs mostly wait on Spark, so run them in threads."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda run: collect_rows(run()), job)
            for name, job in jobs.items()
        }


def collect_by_key(result, *key) -> dict:
    """Index a result's rows by the key columns, asserting that the key is unique."""
    rows = result if isinstance(result, list) else collect_rows(result)
    rows_by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_values(row: dict, *columns) -> tuple:
    return tuple(row[name] for name in columns)


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition against a data directory and return its rows."""
    return run_sql(definitions.build_sql(name), data_dir)


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(found) == list(wanted)
        assert is_same_row(found, wanted), f"{found} != {wanted}"


def is_same_row(found: dict, wanted: dict) -> bool:
    return all(map(_is_same_value, found.values(), wanted.values()))


def _row_sort_key(row: dict) -> list[str]:
    return [f"{v + 0.0:.9g}" if isinstance(v, float) else repr(v) for v in row.values()]


def _is_same_value(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_is_same_value, found, wanted))
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Crash(Exception):
    """Raised to simulate a job crash."""


def crash_on_write(module, writer_name: str, path_substring: str):
    """Patch a module's writer to raise Crash for paths containing `path_substring`."""
    original_write = getattr(module, writer_name)

    def write_or_raise(source, path, *args, **kwargs):
        if path_substring in path:
            raise Crash(path)
        return original_write(source, path, *args, **kwargs)

    return mock.patch.object(module, writer_name, write_or_raise)
