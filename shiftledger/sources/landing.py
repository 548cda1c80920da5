"""Read the raw data that the fetchers write to the landing zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.feed_pages import scan_pages
from shiftledger.sources.files import exists
from shiftledger.sources.tables import read_table, repartition_if_small
from shiftledger.sources.workbooks import scan_workbooks


@dataclass(frozen=True)
class LandingZone:
    """A folder containing the Parquet tables `companies`, `feed_pulls`, `feed_pages` and `timecard_files`.

    If a `feed_pages/` subfolder exists, pages are read from it instead of the table. Likewise, a
    `timecard_files/` subfolder takes precedence over the `workbook` column.
    """

    spark: SparkSession
    folder: str

    def companies(self) -> DataFrame:
        """Return one row per tenant."""
        return read_table(self.spark, self.folder, "companies")

    def pulls(self) -> DataFrame:
        """Return one marker row per completed procedure feed request."""
        return read_table(self.spark, self.folder, "feed_pulls")

    def pages(self) -> DataFrame:
        """Return one row per landed page of the procedure feed."""
        raw_folder = f"{self.folder}/feed_pages"
        if exists(self.spark, raw_folder):
            return scan_pages(self.spark, raw_folder)
        return repartition_if_small(read_table(self.spark, self.folder, "feed_pages"))

    def timecard_files(self) -> DataFrame:
        """Return one row per time-clock download."""
        return read_table(self.spark, self.folder, "timecard_files")

    def workbooks(self, downloads_df: DataFrame) -> DataFrame:
        """Return `file_id` and `workbook` for the given `timecard_files` rows, with null for missing or empty files."""
        raw_folder = f"{self.folder}/timecard_files"
        if exists(self.spark, raw_folder):
            return scan_workbooks(raw_folder, downloads_df)
        return repartition_if_small(
            downloads_df.select("file_id", "workbook"), "file_id"
        )
