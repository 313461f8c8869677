"""Track which run produced each published table."""

import json

from pyspark.sql import SparkSession

from quayside.sources import files


class PublicationLog:
    """A log of manifests, versioned from 1, that each map every published table to its run. Only the latest applies.

    Manifests are immutable and written atomically, so a reader sees either all tables of a publication or none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._seen: tuple[int, dict[str, str]] = (0, {})

    def runs(self) -> dict[str, str]:
        return self._latest()[1]

    def add(self, runs: dict[str, str]) -> None:
        """Publish the given table-to-run entries, leaving those of other tables unchanged."""
        version, previous_runs = self._latest()
        files.create_text_file_atomically(
            self._spark,
            f"{self._folder}/{version + 1}",
            json.dumps(previous_runs | runs, indent=1),
        )

    def _latest(self) -> tuple[int, dict[str, str]]:
        (version, runs), step = self._seen, 1
        while step:
            if files.exists(self._spark, f"{self._folder}/{version + step}"):
                version = version + step
                runs = None
                step = 2 * step
            else:
                step //= 2
        if runs is None:
            runs = json.loads(
                files.read_text_file(self._spark, f"{self._folder}/{version}")
            )
            self._seen = version, runs
        return version, runs
