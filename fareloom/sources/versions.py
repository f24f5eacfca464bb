"""Numbered manifest files listing the Parquet folders in each table version. Creating a manifest commits a write."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from fareloom.sources.files import Folder


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table."""

    number: int
    columns: dict[str, str]
    # Paths relative to the table's `parts` folder, oldest first.
    folders: list[str]
    # Table options, so that tools that discover the table can open it.
    layout: dict[str, Any]
    # Custom metadata that the writing job saves for its next run.
    notes: dict[str, Any]
    # Version number of the last full overwrite.
    replaced_in: int
    # Folders written by this version's upsert, if any.
    upserted: list[str] = field(default_factory=list)
    # Columns dropped from the schema but still present in some data files.
    dropped_columns: list[str] = field(default_factory=list)

    def successor(self, notes: Mapping[str, Any]) -> TableVersion:
        """Return the next version, initially referencing the same data."""
        return replace(self, number=self.number + 1, notes=dict(notes), upserted=[])


def read_version(table_folder: Folder, number: int) -> TableVersion:
    """Read the manifest of a published version."""
    return TableVersion(**json.loads(table_folder.read_text(_file(number))))


def write_version(table_folder: Folder, version: TableVersion) -> None:
    """Publish a version by writing its manifest. Fails if the version number already exists."""
    table_folder.publish_text(
        _file(version.number), json.dumps(asdict(version), indent=2)
    )


def latest_version_number(table_folder: Folder) -> int:
    """Return the latest version number, or 0 if there is none.

    Version numbers are contiguous, so an exponential search needs few lookups even for a long-running stream.
    """

    def is_unpublished(number: int) -> bool:
        return not table_folder.has(_file(number))

    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
        )
        - 1
    )


def _file(number: int) -> str:
    return f"versions/{number:08}.json"
