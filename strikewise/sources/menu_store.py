"""Incremental advice store that tracks nightly versions, rescoring only days with changed features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import SIDES, TradingRules
from strikewise.operators import advice
from strikewise.operators.requests import (
    SYMBOL_DAY_KEY,
    is_ok,
    add_next_quote_date,
    build_next_quote_date_lookup,
    validate_requests,
)
from strikewise.runtime import Lookup, materialize, run_concurrently, union_all
from strikewise.sources.key_sets import AllKeys, KeySet, get_symbol_keys
from strikewise.sources.market_store import MarketStore, Scorer
from strikewise.sources.storage import read_marker, write_marker
from strikewise.sources.versioned_table import VersionedTable
from strikewise.sources.versions import Versions

DAY_KEY_SCHEMA = "symbol string, quote_date date"
TENOR_SCHEMA = ", ".join(
    ["dte double", *(f"{column} int" for column in advice.PREDICTION_COLUMNS)]
)
TENOR_ARRAYS_SCHEMA = ", ".join(
    f"{side}_tenors array<struct<{TENOR_SCHEMA}>>" for side in SIDES
)


class NightlyAdviceStore(Versions):
    """Versioned advice menus under `<folder>/nightly_advice`; each version stores only changed days.

    Each version is derived from one version of the folder's market store and one set of models,
    recorded in its metadata as `market` and `models`. Tradable days are kept in a separate narrow
    table, so resolving a request's quote date reads no menus. A single marker publishes both tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/nightly_advice")
        self._market = MarketStore(spark, folder)
        self._menus = VersionedTable(
            spark, f"{self._folder}/menus", DAY_KEY_SCHEMA, TENOR_ARRAYS_SCHEMA
        )
        self._calendar = VersionedTable(
            spark, f"{self._folder}/calendar", DAY_KEY_SCHEMA, "call_slices int"
        )

    def follow(self, scorer: Scorer) -> int:
        """Publish the scorer's advice for the current market data and return the advice version.

        A single version can apply or roll back any number of nightly updates. New models trigger a
        full rescore. Nothing is written if the advice is up to date. A version interrupted after
        writing its menus is published first, with its original metadata.
        """
        target_metadata = {
            "market": self._market.published().version,
            "models": scorer.fingerprint,
        }
        while self.facts(self.latest()) != target_metadata:
            version = self.latest() + 1
            metadata_path = f"{self.path(version)}/basis"
            if not self._menus.has(version):
                write_marker(self._spark, metadata_path, **target_metadata)
            rescore = partial(
                self._rescored, version, target_metadata["market"], scorer
            )
            changes = self._menus.write(version, rescore)
            self._calendar.write(version, partial(self._calendar_changes, changes))
            self.mark_published(version, **read_marker(self._spark, metadata_path))
        return self.latest()

    def answer(
        self, requests: DataFrame, rules: TradingRules, version: int | None = None
    ) -> DataFrame:
        """Look up advice for requests at a version (default: latest), matching `advice.recommend`.

        Reads only the calendar for the requested symbols and the menus for the resolved dates.
        """
        version = self._published(version)
        validated = materialize(validate_requests(requests, rules))
        calendar = self._calendar.read_some(
            version, get_symbol_keys(validated.filter(is_ok())).pick
        )
        dated_requests = materialize(
            add_next_quote_date(
                validated, build_next_quote_date_lookup(calendar, rules)
            )
        )
        menus = self._menus.read_some(
            version, KeySet.of(SYMBOL_DAY_KEY, dated_requests.filter(is_ok())).pick
        )
        return advice.look_up_trades(dated_requests, Lookup(menus, SYMBOL_DAY_KEY))

    def changed_menus(self, version: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the menus changed by a version.

        Both are empty for the first version, which is the initial load.
        """
        version = self._published(version)
        changes = self._menus.changes(version)
        return _split_before_after(changes if version > 1 else changes.limit(0))

    def revisions(
        self, requests: DataFrame, rules: TradingRules, version: int | None = None
    ) -> DataFrame:
        """Return requests whose answer changed from the previous version, with both answers."""
        version = self._published(version)
        affected = materialize(self.affected(requests, rules, version))
        version_pair = max(version - 1, 1), version
        answer_tasks = (partial(self.answer, affected, rules, v) for v in version_pair)
        old, new = map(advice.as_answers, run_concurrently(self._spark, answer_tasks))
        return advice.compare_answers(old, new).filter("changed").drop("changed")

    def affected(
        self, requests: DataFrame, rules: TradingRules, version: int
    ) -> DataFrame:
        """Return the distinct requests whose answer may have changed in a version.

        Each request is resolved to its first quote date in the union of the old and new calendars.
        If that date's menu is unchanged, both versions contain the date, resolve the request to it,
        and return the same answer.
        """
        removed, added = self.changed_menus(version)
        changed_days = KeySet.of(SYMBOL_DAY_KEY, removed, added)
        filter_by_symbol = partial(changed_days.pick, key=["symbol"])
        calendars = [
            self._calendar.read_some(version, filter_by_symbol),
            _get_tradable_days(removed),
        ]
        combined_calendar = union_all(calendars).select(*SYMBOL_DAY_KEY).distinct()
        validated = validate_requests(filter_by_symbol(requests), rules)
        dated_requests = add_next_quote_date(
            validated, build_next_quote_date_lookup(combined_calendar, rules)
        )
        return changed_days.join_to(dated_requests, "semi").select(requests.columns)

    def _published(self, version: int | None) -> int:
        version = self.latest() if version is None else version
        if self.facts(version) is None:
            raise FileNotFoundError(
                f"{self._folder} has no published version {version or 'yet'}"
            )
        return version

    def _rescored(self, version: int, market_version: int, scorer: Scorer) -> DataFrame:
        """Compute the change rows that sync the menus at `version - 1` with `market_version`."""
        previous_metadata = self.facts(version - 1)
        changed_days = None
        if (
            previous_metadata is not None
            and previous_metadata["models"] == scorer.fingerprint
        ):
            earlier, later = sorted((previous_metadata["market"], market_version))
            snapshots = map(self._market.published, range(earlier + 1, later + 1))
            changed_days = KeySet.of(
                SYMBOL_DAY_KEY, *(snapshot.changed_features() for snapshot in snapshots)
            )
        new_menus = advice.build_advice_lookup(
            self._market.published(market_version).slices(changed_days), scorer.predict
        )
        paired = self._menus.paired_with(
            version - 1, new_menus, (changed_days or AllKeys()).pick
        )
        return paired.filter("before IS DISTINCT FROM after") if version > 1 else paired

    def _calendar_changes(self, menu_changes: DataFrame) -> DataFrame:
        return self._calendar.differences(
            *map(_get_tradable_days, _split_before_after(menu_changes))
        )


def _split_before_after(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    def select_image(image_col: str) -> DataFrame:
        return changes.filter(F.isnotnull(image_col)).select(
            *SYMBOL_DAY_KEY, f"{image_col}.*"
        )

    return select_image("before"), select_image("after")


def _get_tradable_days(menus: DataFrame) -> DataFrame:
    """Return the days with traded calls, which are the only dates a request can resolve to."""
    days = menus.select(*SYMBOL_DAY_KEY, F.size("call_tenors").alias("call_slices"))
    return days.filter("call_slices > 0")
