"""Bookmarks for incremental processing: skip partitions unchanged since a step last ran.

A partition's version is derived from the names, sizes and modification times of its files. Each
step stores one digest per partition in a small state file. This detects changes from any writer,
and a lost or truncated state file only causes reprocessing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from lakerefine.sources.files import Location, digest
from lakerefine.sources.table import Partition, Table, AffectedPartitions

PartitionVersions = Mapping[Partition, str]


def versions(
    step_config: object, source: Table, target: Table | None = None
) -> PartitionVersions:
    """Return a digest of everything a step's output depends on, for each ``source`` partition.

    The digest covers ``step_config`` (e.g. its rules) and the partition's files in both tables.
    """
    source.require_whole()
    target_versions = target.versions() if target else {}
    return {
        partition: digest(
            repr(step_config), version, target_versions.get(partition, "")
        )
        for partition, version in source.versions().items()
    }


@dataclass(frozen=True)
class Bookmark:
    """Tracks the partition versions that a step has processed."""

    file: Location

    def pending(self, current_versions: PartitionVersions) -> AffectedPartitions:
        """Return the new or changed partitions, or ``None`` if no partition is up to date."""
        processed = self._seen()
        changed = {
            p
            for p, version in current_versions.items()
            if processed.get(digest(repr(p))) != version
        }
        return changed if len(changed) < len(current_versions) else None

    def lost_any(self, current_versions: PartitionVersions) -> bool:
        """Return whether any previously processed partition has been removed."""
        return not set(self._seen()) <= {
            digest(repr(partition)) for partition in current_versions
        }

    def save(self, current_versions: PartitionVersions) -> None:
        self.file.write_text(
            "\n".join(f"{digest(repr(p))}:{v}" for p, v in current_versions.items())
        )

    def _seen(self) -> dict[str, str]:
        lines = self.file.read_text().split() if self.file.exists() else ()
        return dict(line.partition(":")[::2] for line in lines)
