"""Persistent state for a resumable harvest of one kind: parsed pages and their positions.

Delivery n is written as version n of four output tables, in this order:

1. ``pages``: the newly parsed captures. Raw payloads are not needed after this step.
2. ``walks``: new or existing pages of paginated lists whose position the delivery changes.
3. ``quarantine``, plus tombstones for the records of pages that lost their position.
4. The records. Publishing them commits the delivery.

Each step depends only on the previous steps, so a restart resumes from the first missing one.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlake.sources import files, live_rows, run_ranges, versions
from threadlake.sources.harvest_outputs import RecordStore
from threadlake.sources.keyed_table import KeyedTable

_PAGE_MOVES_SCHEMA = (
    "run_id BIGINT, capture_id BIGINT, page_no INT, had_place BOOLEAN, delivery INT"
)
_PAGINATION_SCHEMA = """
    capture_id BIGINT, run_id BIGINT, kind STRING, subject_id STRING, url STRING,
    fetched_at TIMESTAMP_NTZ, status STRING, usable BOOLEAN, item_count INT, is_end BOOLEAN,
    next_url STRING, totals BIGINT"""


def read_pagination(spark: SparkSession, output: str) -> DataFrame:
    """Read the status and pagination metadata of a ledger's JSON pages, without their items."""
    table = f"{output}/pages"
    return versions.read_versions(
        spark, table, versions.list_published_versions(spark, table), _PAGINATION_SCHEMA
    )


def read_known_captures(outputs: Iterable[str], runs: DataFrame) -> DataFrame:
    """Read the id and kind of all ledger captures for ``runs``; may include some from other runs."""
    spark = runs.sparkSession
    tables = [f"{output}/pages" for output in outputs]
    version_paths = (
        versions.version_path(t, n)
        for t in tables
        for n in versions.list_published_versions(spark, t)
    )
    folders, run_filter = run_ranges.prune_range_folders(
        run_ranges.list_range_folders(spark, version_paths), runs
    )
    pages = spark.read.schema("capture_id BIGINT, run_id BIGINT, kind STRING").parquet(
        *folders
    )
    return pages.where(run_filter).select("capture_id", "kind")


@dataclass(frozen=True)
class PageLedger:
    """Tracks the source pages of the records in ``store``, saved under ``output`` with ``schema``."""

    spark: SparkSession
    store: RecordStore
    output: str
    schema: StructType

    def __post_init__(self):
        if len(versions.list_published_versions(self.spark, self.records_path)) > len(
            self._deliveries("pages")
        ):
            raise ValueError(
                f"{self.output} has records whose pages are not in its ledger"
            )

    @property
    def records_path(self) -> str:
        """Path of the record table."""
        return self.store.path_in(self.output)

    def records(self) -> DataFrame:
        """Read the records of all committed deliveries, as downstream jobs see them."""
        if versions.list_published_versions(self.spark, self.records_path):
            return self.store.read(self.spark, self.records_path)
        return versions.read_versions(
            self.spark, self.records_path, [], self.store.schema()
        )

    def supersede(self, old_positions: DataFrame, delivery: int) -> None:
        """Tombstone the records written for ``old_positions``, effective when ``delivery`` commits.

        Scans only the deliveries that assigned those positions, plus any rewritten files.
        """
        source_deliveries = [
            row.delivery
            for row in old_positions.select("delivery").distinct().collect()
        ]
        records = self.store.read(
            self.spark, self.records_path, within=source_deliveries
        )
        stale_records = records.join(old_positions, "capture_id", "semi")
        live_rows.supersede(stale_records, self.records_path, delivery)

    def compact(self) -> None:
        """Compact the small files written by deliveries and permanently drop superseded records."""
        if versions.list_published_versions(self.spark, self.records_path):
            KeyedTable(self.spark, self.records_path).compact()

    def enter(self, parsed_pages: DataFrame, span: float) -> None:
        """Append the parsed pages of a new delivery, whose run ids differ by at most ``span``."""
        with versions.draft(self.spark, f"{self.output}/pages") as draft_path:
            run_ranges.append_by_run(parsed_pages, draft_path, span=span)

    def unfinished(self) -> list[int]:
        """List the deliveries whose records are not yet published, in ascending order."""
        committed = versions.list_published_versions(self.spark, self.records_path)
        return sorted(set(self._deliveries("pages")).difference(committed))

    def pages(self, delivery: int | None = None) -> DataFrame:
        """Read the pages of one delivery, or of all deliveries by default."""
        deliveries = self._deliveries("pages") if delivery is None else [delivery]
        return versions.read_versions(
            self.spark, f"{self.output}/pages", deliveries, self.schema
        )

    def history(self, delivery: int, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the pages of ``runs`` and their latest positions, if any, before ``delivery``.

        A position is a ``page_no`` and the ``delivery`` that assigned it and wrote its records.
        """
        pages, moves = self._by_run(delivery, runs)
        positions = moves.groupBy("run_id", "capture_id").agg(
            F.max_by("page_no", "delivery").alias("page_no"),
            F.max("delivery").alias("delivery"),
        )
        return pages, positions.where("page_no IS NOT NULL")

    def moves(self, delivery: int) -> DataFrame | None:
        """Read a delivery's page position changes, or return None if not yet computed."""
        if delivery not in self._deliveries("walks"):
            return None
        return versions.read_versions(
            self.spark, f"{self.output}/walks", [delivery], _PAGE_MOVES_SCHEMA
        )

    def enter_moves(self, moves: DataFrame, delivery: int) -> None:
        """Write a delivery's page position changes."""
        with versions.draft(self.spark, f"{self.output}/walks", delivery) as draft_path:
            run_ranges.append_by_run(
                moves.withColumn("delivery", F.lit(delivery)), draft_path
            )

    def _by_run(self, before_delivery: int, runs: DataFrame) -> list[DataFrame]:
        """Read earlier deliveries' pages and moves from the partitions that may contain ``runs``."""
        schemas = {
            f"{self.output}/pages": self.schema,
            f"{self.output}/walks": _PAGE_MOVES_SCHEMA,
        }
        version_paths = [
            versions.version_path(table, n)
            for table in schemas
            for n in range(before_delivery)
        ]
        folders, run_filter = run_ranges.prune_range_folders(
            run_ranges.list_range_folders(self.spark, version_paths), runs
        )
        return [
            self.spark.read.schema(schema)
            .parquet(*(folder for folder in folders if folder.startswith(table)))
            .where(run_filter)
            for table, schema in schemas.items()
        ]

    def _deliveries(self, table: str) -> list[int]:
        return versions.list_published_versions(self.spark, f"{self.output}/{table}")


def append_pages_by_kind(
    ledgers: Mapping[str, PageLedger], parsed_pages: DataFrame, span: float
) -> None:
    """Append each page to the ledger for its kind, evaluating ``parsed_pages`` only once.

    Multiple kinds are staged in one partitioned write, then each partition is moved to its ledger.
    """
    first_ledger, *other_ledgers = ledgers.values()
    if not other_ledgers:
        first_ledger.enter(parsed_pages, span)
        return
    spark = first_ledger.spark
    staging_folder = files.ManagedFolder(
        spark, f"{first_ledger.output}/pages/_drafts/{uuid.uuid4().hex}"
    )
    try:
        labelled_pages = parsed_pages.withColumn("ledger", F.col("kind"))
        run_ranges.append_by_run(
            labelled_pages, staging_folder.path, "ledger", span=span
        )
        for partition in files.children(spark, staging_folder.path):
            ledger = ledgers[partition.removeprefix("ledger=")]
            with versions.draft(spark, f"{ledger.output}/pages") as draft_path:
                files.move(spark, f"{staging_folder.path}/{partition}", draft_path)
    finally:
        staging_folder.remove()
