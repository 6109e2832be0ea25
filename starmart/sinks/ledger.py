"""Tracks which months have been fully loaded into a target."""

from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from starmart.files import list_folder, read_text, write_text


@dataclass(frozen=True)
class MonthLedger:
    """Stores each month's trip count and input version in a marker file in ``<folder>/_months``.

    A missing or empty marker means the month is incomplete.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> dict[str, int]:
        """Return the trip count for each completed month."""
        return {
            period: int(trip_count)
            for period, (trip_count, _, _) in self._notes().items()
        }

    def versions(self) -> dict[str, str]:
        """Return the input version for each completed month, or an empty string if unknown."""
        return {period: version for period, (_, _, version) in self._notes().items()}

    def record(self, period: str, trip_count: int, version: str = "") -> None:
        """Mark a month as complete. Call this only after all of its data has been written."""
        write_text(self.spark, self._marker(period), f"{trip_count}\n{version}")

    def reopen(self, period: str) -> None:
        """Mark a month as incomplete. Call this before overwriting any of its data."""
        write_text(self.spark, self._marker(period), "")

    def _notes(self) -> dict[str, tuple[str, str, str]]:
        return {
            unquote(marker.name): content.partition("\n")
            for marker in list_folder(self.spark, f"{self.folder}/_months")
            if (content := read_text(self.spark, marker.path))
        }

    def _marker(self, period: str) -> str:
        return f"{self.folder}/_months/{quote(period, safe='')}"
