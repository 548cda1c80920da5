"""Read and write raw procedure feed responses in a landing folder.

A landing folder may contain two kinds of files, at any depth:

- `pull-<id>-page-<n>.json`: a single raw response. An empty file is treated as a missing page.
- `part-*.json`: JSON Lines with one `{"pull_id", "page_no", "body"}` record per response. `land_pages` writes
  this format so that a large archive does not produce millions of small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schemas import FEED_PAGES_SCHEMA, to_ddl
from shiftledger.sources.files import read_files

_PAGE_FILE_PATTERN = r"r'^pull-(-?\d+)-page-(-?\d+)\.json$'"


def land_pages(pages_df: DataFrame, folder: str) -> None:
    """Append pages to a landing folder as JSON Lines, leaving the response bodies unchanged."""
    pages_df.select(*FEED_PAGES_SCHEMA).write.mode("append").json(folder)


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read `pull_id`, `page_no` and `body` for every page in a landing folder, including malformed bodies."""
    bundled_df = spark.read.json(
        folder,
        to_ddl(FEED_PAGES_SCHEMA),
        mode="FAILFAST",
        pathGlobFilter="part-*.json",
        recursiveFileLookup=True,
    )
    single_page_df = (
        read_files(spark, folder, "pull-*-page-*.json")
        .filter(f"name RLIKE {_PAGE_FILE_PATTERN}")
        .selectExpr(
            f"bigint(regexp_extract(name, {_PAGE_FILE_PATTERN}, 1)) AS pull_id",
            f"int(regexp_extract(name, {_PAGE_FILE_PATTERN}, 2)) AS page_no",
            "string(content) AS body",
        )
    )
    return bundled_df.unionByName(single_page_df)
