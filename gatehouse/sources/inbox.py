"""An inbox directory for file deliveries awaiting ingestion."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from gatehouse.sources import files


class Delivery(NamedTuple):
    """A Parquet file or directory. A reused name with a different size or modification time is a new delivery."""

    name: str
    size: int
    delivered_us: int


@dataclass(frozen=True)
class Inbox:
    """The deliveries in `folder`. If `archive` is set (on the same file system), ingested ones are moved there."""

    spark: SparkSession
    folder: str
    archive: str | None = None

    def __post_init__(self) -> None:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"No inbox at {self.folder}")
        if self.archive and files.is_within(self.spark, self.archive, self.folder):
            raise ValueError("The archive must not lie in the inbox")

    def deliveries(self) -> list[Delivery]:
        """List complete deliveries, sorted by name. Producers should write to a `_`-prefixed name and then rename."""
        names = [
            name
            for name in files.child_names(self.spark, self.folder)
            if _is_visible(name)
        ]
        return [
            Delivery(name, *files.stamp(self.spark, self.path(name)))
            for name in names
            if self._is_whole(name)
        ]

    def path(self, name: str) -> str:
        """Return the path of a delivery in the inbox."""
        return f"{self.folder}/{name}"

    def put_away(self, delivery: Delivery, number: int) -> None:
        """Move a delivery to the archive, if configured, under a subdirectory named after its assigned `number`."""
        if self.archive:
            files.move_without_overwrite(
                self.spark,
                self.path(delivery.name),
                f"{self.archive}/{number:010d}/{delivery.name}",
            )

    def _is_whole(self, name: str) -> bool:
        entries = files.child_names(self.spark, self.path(name))
        return "_temporary" not in entries and any(map(_is_visible, entries))


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
