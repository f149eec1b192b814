"""Versioning for a set of tables. Only fully written versions are visible to readers."""

from pyspark.sql import SparkSession

from strikewise.sources.storage import list_names, read_marker, write_marker


class Versions:
    """Directories `versions/<n>`, numbered from 1 and committed by a marker in `published`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def path(self, version: int) -> str:
        """Return the directory containing a version's tables."""
        return f"{self._folder}/versions/{version}"

    def latest(self) -> int:
        """Return the latest published version, or 0 if there is none."""
        candidates = self._newest_first("published")
        return next(
            (version for version in candidates if self.facts(version) is not None), 0
        )

    def facts(self, version: int) -> dict | None:
        """Return a version's metadata, or None if it is not published."""
        return read_marker(self._spark, f"{self._folder}/published/{version}")

    def mark_published(self, version: int, **metadata: object) -> None:
        """Make a version visible to readers. All of its tables must already be written."""
        write_marker(self._spark, f"{self._folder}/published/{version}", **metadata)

    def _newest_first(self, marker_dir: str) -> list[int]:
        return sorted(
            map(int, list_names(self._spark, f"{self._folder}/{marker_dir}")),
            reverse=True,
        )
