"""Incremental forward fill of prices and indicators, from each history's earliest changed day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import INDICATORS
from strikewise.operators.history import DAY_KEY, HISTORY_KEY, get_last_daily_prices
from strikewise.operators.market import attach_macro, get_daily_indicators
from strikewise.operators.ordered import preceding_rows_window
from strikewise.runtime import run_concurrently, union_all
from strikewise.sources.change_table import RowFilter, Reader
from strikewise.sources.key_sets import KeySet
from strikewise.sources.versioned_table import VersionedTable, differs_in

# Maps each daily value column to the column holding the value carried forward from earlier days.
CARRY_FORWARD_COLUMNS = {
    "final_price": "earlier_price",
    **{name: f"earlier_{name}" for name in INDICATORS},
}
# Daily columns required by `history.fill_from_daily_context`.
CONTEXT_COLUMNS = ("earlier_price", *INDICATORS)
# Sentinel date, later than any date with a four-digit year.
END_OF_HISTORY = "date_from_unix_date(3000000)"


class CarryForwardStore:
    """Stores the values carried forward into each day on which a history has slices.

    Each history ends with a sentinel row holding the values to carry into a new day. The first
    stored row on or after any date therefore has all the state needed to resume the fill. An update
    reads a history from its earliest changed day and writes only the rows that differ. Appending a
    day reads just the sentinel row, then writes that row and the new day's row.
    """

    def __init__(self, spark: SparkSession, path: str):
        def to_double_schema(names) -> str:
            return ", ".join(f"{name} double" for name in names)

        self._spark = spark
        key_schema = "quote_date date, symbol string, side string"
        value_columns = [*CARRY_FORWARD_COLUMNS, *CARRY_FORWARD_COLUMNS.values()]
        self._days = VersionedTable(
            spark, f"{path}/days", key_schema, to_double_schema(value_columns)
        )
        self._macro = VersionedTable(
            spark, f"{path}/macro", "macro_date date", to_double_schema(INDICATORS)
        )

    def read_some(self, version: int, pick: RowFilter | None = None) -> DataFrame:
        """Return a version's days with their forward-filled indicators and `earlier_price`."""
        return self._days.read_some(version, pick).select(*DAY_KEY, *CONTEXT_COLUMNS)

    def update(
        self, version: int, slices: Reader, slice_changes: DataFrame, macro: DataFrame
    ) -> DataFrame:
        """Write a version from its slices, their change rows and the full indicator table.

        Returns the keys of the days whose fill values changed.
        """

        def compute_changes() -> DataFrame:
            get_repriced_days = partial(
                KeySet.of, DAY_KEY, slice_changes.filter(differs_in("underlying_last"))
            )
            get_restated_days = partial(self._restated_days, version, macro)
            repriced_days, restated_days = run_concurrently(
                self._spark, [get_repriced_days, get_restated_days]
            )
            read_previous = partial(self._days.read_some, version - 1)
            start_dates = _get_start_dates(
                union_all([repriced_days.table, read_previous(restated_days.pick)])
            )
            previous_rows = _read_from_start_dates(read_previous, start_dates)
            days = union_all(
                [
                    repriced_days.omit(previous_rows).filter(
                        f"quote_date < {END_OF_HISTORY}"
                    ),
                    get_last_daily_prices(slices(repriced_days.pick)),
                    start_dates.table.selectExpr(
                        *HISTORY_KEY, f"{END_OF_HISTORY} AS quote_date"
                    ),
                ]
            )
            seeds = _get_first_rows(previous_rows)
            indicators = self._macro.read_some(version)
            filled = resume_fill(
                days.select(*DAY_KEY, "final_price"), seeds, indicators
            )
            return self._days.differences(previous_rows, filled)

        day_changes = self._days.write(version, compute_changes).filter(
            f"quote_date < {END_OF_HISTORY}"
        )
        return day_changes.filter(differs_in(*CONTEXT_COLUMNS)).select(*DAY_KEY)

    def _restated_days(self, version: int, macro: DataFrame) -> KeySet:
        """Write the indicator changes since the previous version and return the affected days."""
        previous = self._macro.read_some(version - 1)
        current = get_daily_indicators(macro)
        macro_changes = self._macro.write(
            version, partial(self._macro.differences, previous, current)
        )
        return KeySet(
            macro_changes.selectExpr("macro_date AS quote_date"), ["quote_date"]
        )


def resume_fill(days: DataFrame, seeds: DataFrame, macro: DataFrame) -> DataFrame:
    """Forward-fill the trailing `days` of each history, starting from the values in `seeds`."""
    # Treat each seed as an extra day holding the carried values. Its null date sorts first.
    seed_days = seeds.selectExpr(
        *HISTORY_KEY,
        *(f"{CARRY_FORWARD_COLUMNS[name]} AS {name}" for name in CARRY_FORWARD_COLUMNS),
    )
    preceding_window = preceding_rows_window(HISTORY_KEY, ["quote_date"])
    return (
        union_all([attach_macro(days, macro), seed_days])
        .withColumns(
            {
                CARRY_FORWARD_COLUMNS[name]: F.last(name, True).over(preceding_window)
                for name in CARRY_FORWARD_COLUMNS
            }
        )
        .withColumns(
            {name: F.coalesce(name, CARRY_FORWARD_COLUMNS[name]) for name in INDICATORS}
        )
        .filter("quote_date IS NOT NULL")
    )


def _get_start_dates(days: DataFrame) -> KeySet:
    """Return each history's earliest date in `days` as `start`."""
    start_dates = days.groupBy(*HISTORY_KEY).agg(F.min("quote_date").alias("start"))
    return KeySet(start_dates, HISTORY_KEY, start=F.unix_date(F.min("start")))


def _read_from_start_dates(stored: Reader, start_dates: KeySet) -> DataFrame:
    def filter_from_start(days: DataFrame) -> DataFrame:
        recent_days = days.filter(
            f"quote_date >= date_from_unix_date({start_dates.measures['start'] or 0})"
        )
        trailing_days = start_dates.join_to(
            start_dates.pick(recent_days), "inner"
        ).filter("quote_date >= start")
        return trailing_days.select(days.columns)

    return stored(filter_from_start)


def _get_first_rows(trailing_days: DataFrame) -> DataFrame:
    first_values = (
        F.min_by(name, "quote_date").alias(name)
        for name in CARRY_FORWARD_COLUMNS.values()
    )
    return trailing_days.groupBy(*HISTORY_KEY).agg(*first_values)
