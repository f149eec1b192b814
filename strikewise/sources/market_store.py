"""Versioned store for the nightly job's merged inputs and scored examples, published atomically."""

from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import EXAMPLE_KEY, FEATURES, SIDES, TradingRules
from strikewise.operators.advice import Predictor
from strikewise.operators.quotes import filter_min_dte, add_overall_volume
from strikewise.runtime import run_concurrently
from strikewise.sources import vendor
from strikewise.sources.example_store import (
    VALUE_TYPES,
    ExampleStore,
    to_change_feed,
    with_side,
)
from strikewise.sources.key_sets import KeySet
from strikewise.sources.merged_inputs import (
    MergedChain,
    MergedIndicators,
    MergedInput,
    MergedPrices,
)
from strikewise.sources.slice_store import MarketChange
from strikewise.sources.storage import (
    append_batch,
    read_batches,
    read_marker,
    write_marker,
    write_table_once,
)
from strikewise.sources.tables import empty_input, read_input
from strikewise.sources.versioned_table import VersionedTable, differs_in
from strikewise.sources.versions import Versions

MERGED_INPUTS = {
    "option_chain": MergedChain,
    "underlying_prices": MergedPrices,
    "macro_daily": MergedIndicators,
}


class Scorer(NamedTuple):
    """Predictor for the active models, with a fingerprint that changes whenever they do."""

    predict: Predictor
    fingerprint: str


class MarketSnapshot:
    """Immutable snapshot of one published `version`, unaffected by later versions."""

    def __init__(self, spark: SparkSession, folder: str, version: int, metadata: dict):
        self._spark = spark
        self._folder = folder
        self.version = version
        self.facts = metadata

    def quotes(self, rules: TradingRules) -> DataFrame:
        """Return the cleaned quotes, one per contract and day."""
        return _clean_chain(self.table("option_chain"), rules)

    def table(self, name: str) -> DataFrame:
        """Read one of the three typed input tables, with all deliveries up to this version."""
        source, files = (
            empty_input(self._spark, table) for table in (name, "vendor_files")
        )
        return MERGED_INPUTS[name](source, files, self._folder).read(
            self.facts["merges"][name]
        )

    def follows(self, rules: TradingRules) -> bool:
        """Return whether the stored features are consistent with `rules`."""
        return self.facts["rules"] == _feature_rules(rules)

    def examples(self) -> DataFrame:
        """Return all examples with their split, features, label and `prediction`."""
        return self._store.examples.read(self.version).select(
            *EXAMPLE_KEY, *VALUE_TYPES, "prediction"
        )

    def example_table(self) -> VersionedTable:
        """Return the table backing `examples`, including its change rows and other versions."""
        return self._store.examples

    def changes(self) -> DataFrame:
        """Return the change feed of examples inserted, updated or deleted in this version."""
        return to_change_feed(self._store.examples.changes(self.version))

    def changed_features(self) -> DataFrame:
        """Return the keys of examples whose features changed, ignoring label-only changes."""
        has_changed = differs_in(*(name for name in FEATURES if name in VALUE_TYPES))
        return (
            self._store.examples.changes(self.version)
            .filter(has_changed)
            .select(*EXAMPLE_KEY)
        )

    def slices(self, keys: KeySet | None = None) -> DataFrame:
        """Return slices with their 16 features, optionally for the symbols or dates in `keys`."""
        table = self._store.examples
        examples = (
            table.read_some(self.version, keys.pick)
            if keys
            else table.read(self.version)
        )
        long_examples = examples.filter(
            F.col("strategy").isin([f"long_{side}" for side in SIDES])
        )
        return with_side(long_examples).drop(
            "strategy", "win_rate", "label", "prediction"
        )

    def slice_totals(self) -> DataFrame:
        """Return slices with their outcomes, as input for `features.build_features_from_totals`."""
        return self._store.slices.read(self.version)

    @cached_property
    def _store(self) -> ExampleStore:
        return ExampleStore(self._spark, self._folder)


class MarketStore(Versions):
    """Versioned market data under `<folder>/nightly`: an initial load, then one per file batch.

    A version is *staged* by writing its changes to every table, and *published* by writing a single
    commit marker that records each table's position. Readers rely only on that marker, so
    publishing is atomic. An interrupted version keeps its files and is completed by the next run.

    Each version builds on the latest one. Readers use the *active* version (`in_service`), which
    is the latest unless an earlier one is *pinned* (`hold`).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/nightly")
        self._inbox = f"{self._folder}/applied_files"

    def published(self, version: int | None = None) -> MarketSnapshot:
        """Return a snapshot of a published version, defaulting to the currently active one."""
        version = self.in_service() if version is None else version
        metadata = self.facts(version)
        if metadata is None:
            raise FileNotFoundError(
                f"{self._folder} has no published version {version or 'yet'}"
            )
        return MarketSnapshot(self._spark, self._folder, version, metadata)

    def in_service(self) -> int:
        """Return the pinned version if any, otherwise the latest, or 0 if none is published."""
        # Writers pin before publishing a suspect version, so read in reverse order to avoid a race.
        latest = self.latest()
        paths = (
            f"{self._folder}/holds/{hold_id}" for hold_id in self._newest_first("holds")
        )
        hold_markers = filter(None, (read_marker(self._spark, path) for path in paths))
        return next(hold_markers, {}).get("version") or latest

    def hold(self, version: int | None) -> None:
        """Pin a published version as active, regardless of later ones. Pass None to unpin."""
        pinned_version = None if version is None else self.published(version).version
        hold_id = max(self._newest_first("holds"), default=0) + 1
        write_marker(
            self._spark, f"{self._folder}/holds/{hold_id}", version=pinned_version
        )

    def unapplied(self, files: DataFrame) -> DataFrame:
        """Return the delivered files not yet applied by any published version."""
        stored = read_batches(self._spark, self._inbox, files.schema)
        return files.join(
            stored.filter(F.col("batch_id") <= self.latest()), "file_id", "anti"
        )

    def load(self, data_dir: str, scorer: Scorer, rules: TradingRules) -> None:
        """Publish the tables in `data_dir` as version 1, unless a version is already published."""
        if self.latest() > 0:
            return
        metadata = self._begin(
            1, rules=_feature_rules(rules), models=scorer.fingerprint
        )
        no_files = empty_input(self._spark, "vendor_files")
        tables = {
            name: input_cls(
                read_input(self._spark, data_dir, name), no_files, self._folder
            )
            for name, input_cls in MERGED_INPUTS.items()
        }
        run_concurrently(self._spark, (table.load for table in tables.values()))
        self._derive(1, tables, scorer, rules, metadata)
        self.publish()

    def stage(
        self, files: DataFrame, scorer: Scorer, rules: TradingRules, **extra: object
    ) -> bool:
        """Stage the next version if there are unapplied files or new models. Return True if staged.

        `extra` is added to the version's metadata.
        """
        prev = self.published(self.latest())
        version = prev.version + 1
        new_files = self.unapplied(files)
        if not prev.follows(rules):
            raise ValueError(
                f"{self._folder} was made under other rules: {prev.facts['rules']}"
            )
        in_progress = (
            read_marker(self._spark, f"{self.path(version)}/begun") is not None
        )
        if (
            not in_progress
            and prev.facts["models"] == scorer.fingerprint
            and new_files.isEmpty()
        ):
            return False

        metadata = self._begin(
            version, **extra, rules=prev.facts["rules"], models=scorer.fingerprint
        )
        batch_files = append_batch(new_files, self._inbox, version)
        tables = {
            name: input_cls(empty_input(self._spark, name), batch_files, self._folder)
            for name, input_cls in MERGED_INPUTS.items()
        }
        unknown_files = batch_files.filter(
            ~F.col("feed").isin([feed.name for feed in vendor.FEEDS])
        )
        rejects = (
            partial(vendor.rejects, unknown_files),
            f"{self.path(version)}/rejects",
        )
        merges = (table.merge_deliveries for table in tables.values())
        run_concurrently(
            self._spark, [*merges, partial(write_table_once, self._spark, *rejects)]
        )
        self._derive(version, tables, scorer, rules, metadata)
        return True

    def staged(self) -> MarketSnapshot:
        """Return a snapshot of the staged version, for validation before publishing."""
        version = self.latest() + 1
        metadata = read_marker(self._spark, f"{self.path(version)}/staged")
        if metadata is None:
            raise RuntimeError(
                f"Version {version} has not been staged in {self._folder}"
            )
        return MarketSnapshot(self._spark, self._folder, version, metadata)

    def publish(self) -> MarketSnapshot:
        """Publish the staged version, making it visible to readers."""
        snapshot = self.staged()
        self.mark_published(snapshot.version, **snapshot.facts)
        return snapshot

    def _begin(self, version: int, **metadata: object) -> dict:
        """Start a version or resume an interrupted one, and return its initial metadata."""
        marker_path = f"{self.path(version)}/begun"
        stored = read_marker(self._spark, marker_path)
        if stored is None:
            write_marker(self._spark, marker_path, **metadata)
            return metadata
        if stored["rules"] != metadata["rules"]:
            raise ValueError(
                f"{self._folder} was begun under other rules: {stored['rules']}"
            )
        # If the models changed, scores may come from either set, so make the next version rescore.
        return (
            stored
            if stored["models"] == metadata["models"]
            else stored | {"models": None}
        )

    def _derive(
        self,
        version: int,
        tables: dict[str, MergedInput],
        scorer: Scorer,
        rules: TradingRules,
        metadata: dict,
    ) -> None:
        """Update the examples from the merged inputs and mark the version as staged."""
        chain, prices, macro = tables.values()
        prev = self.facts(version - 1) or {
            "merges": {"option_chain": 0},
            "models": None,
        }
        prev_merges = prev["merges"]["option_chain"]
        change = MarketChange(
            quotes=lambda pick: _clean_chain(chain.read_some(pick=pick), rules),
            earlier_quotes=lambda pick: _clean_chain(
                chain.read_some(prev_merges, pick), rules
            ),
            touched=chain.delivered,
            prices=lambda pick: prices.read_some(pick=pick),
            repriced=prices.delivered,
        )
        ExampleStore(self._spark, self._folder, rules).update(
            version,
            change,
            macro.read_some(),
            scorer.predict,
            prev["models"] != scorer.fingerprint,
        )
        merge_counts = {name: table.merges() for name, table in tables.items()}
        write_marker(
            self._spark, f"{self.path(version)}/staged", **metadata, merges=merge_counts
        )


def _clean_chain(chain: DataFrame, rules: TradingRules) -> DataFrame:
    # Merged quotes have no file position, so use the chain's natural order as the quote ID.
    quotes = chain.withColumn("quote_id", F.struct("expire_date", "strike")).drop(
        "action"
    )
    return add_overall_volume(filter_min_dte(quotes, rules.min_dte))


def _feature_rules(rules: TradingRules) -> list:
    """Return the rule settings that affect feature values."""
    return [
        rules.min_dte,
        rules.band.lower,
        rules.band.upper,
        rules.last_train_date.isoformat(),
    ]
