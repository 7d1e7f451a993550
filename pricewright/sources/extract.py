"""Detect when the files in an input directory have been replaced by a new extract."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from threading import Lock

from pyspark.sql import SparkSession

from pricewright.schema import BOOK_TABLES, ORDER_TABLES, Table
from pricewright.sources.book import table_path
from pricewright.sources.files import Files
from pricewright.sources.versions import Commit, Location

# The order tables must stay consistent, so a change to one invalidates all six. Feeds may be appended to.
_TABLE_GROUPS = {
    table.name: ORDER_TABLES if table in ORDER_TABLES else (table,)
    for table in BOOK_TABLES
}


class SourceSnapshot:
    """Fingerprints of the tables in an input directory, each captured on first access.

    Fingerprints use file paths, sizes and modification times, so no data is read.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._files = Files(spark, source)
        self._source = source
        self._seen: dict[tuple[Table, ...], str] = {}
        self._listing = Lock()

    def fingerprint(self, table_name: str) -> str | None:
        """Return the fingerprint of the table's group, or None for feeds and non-input tables."""
        if not (tables := _TABLE_GROUPS.get(table_name)):
            return None
        with self._listing:
            if tables not in self._seen:
                self._seen[tables] = self._digest(tables)
            return self._seen[tables]

    def fingerprint_of_all(self) -> str:
        return self._digest(BOOK_TABLES)

    def underlies(self, table_name: str, location: Location) -> bool:
        """Return whether the published table derives from this extract or has no recorded extract."""
        return location.extract in (self.fingerprint(table_name), None)

    def taken_up(self, commit: Commit) -> Commit:
        """Return a copy of ``commit`` that resets the locations of tables derived from other extracts."""
        reset_locations = {
            table_name: Location(revision=location.revision)
            for table_name, location in commit.tables.items()
            if not self.underlies(table_name, location)
        }
        return replace(commit, tables={**commit.tables, **reset_locations})

    def has_changed(self) -> bool:
        """Return whether any table's files have changed since its fingerprint was cached."""
        return any(
            self._digest(tables) != digest for tables, digest in self._seen.items()
        )

    def _digest(self, tables: tuple[Table, ...]) -> str:
        files = sorted(
            file
            for table in tables
            for file in self._files.listing(table_path(self._source, table))
        )
        return sha256(repr(files).encode()).hexdigest()[:16]
