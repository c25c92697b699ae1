"""Incremental ingestion of capture batches into an existing record store.

Each capture is parsed once, on first arrival. When a list receives new pages, its pagination chain
is traversed again using only the stored links. Records are appended for pages that gain a position
in the chain, superseded for pages that lose theirs, and left unchanged for all others.
"""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.operators import cursors, harvests
from threadlake.operators.pages import JSON_KINDS, deduplicate_captures
from threadlake.operators.pruning import prefilter_by_bitmap
from threadlake.operators.skew import skew_join
from threadlake.settings import configure_session
from threadlake.sources import versions
from threadlake.sources.harvest_outputs import RecordStore
from threadlake.sources.page_ledger import (
    PageLedger,
    append_pages_by_kind,
    read_known_captures,
)
from threadlake.sources.scratch import Workspace, stage, staging_scope

_RUN_KEY = ["run_id", "kind"]
_CAPTURE_KEY = ["capture_id", "kind"]
_BOUNDS_SQL = """
    struct(min(run_id) AS first_run, max(run_id) AS last_run,
           min(capture_id) AS first_capture, max(capture_id) AS last_capture)"""


def ingest_capture_batch(
    captures: DataFrame,
    runs: DataFrame,
    templates: DataFrame,
    stores: Mapping[str, RecordStore],
    output: str,
) -> dict[str, PageLedger]:
    """Ingest new captures for ``runs`` and commit any unfinished earlier batches.

    ``captures`` may be an increment or the full history. It is scanned once for its keys and once
    per parser. Each kind in ``stores`` has a ledger at ``<output>/<kind>``.
    """
    spark = captures.sparkSession
    ledger_paths = {kind: f"{output}/{kind}" for kind in stores}
    configure_session(spark)

    def commit_pending_batches(kind: str, ledger: PageLedger) -> None:
        for batch_id in ledger.unfinished():
            _commit_batch(ledger, batch_id, kind, templates)

    def ingest_kinds(
        kinds: list[str], new_captures: DataFrame, workspace: Workspace
    ) -> dict[str, PageLedger]:
        requested, bounds = workspace.stage_measured(
            _filter_by_kind(new_captures, kinds)
            .groupBy("capture_id", "collection")
            .agg(
                F.first("run_id").alias("run_id"), F.collect_set("kind").alias("kinds")
            ),
            F.expr(_BOUNDS_SQL),
        )
        parsed = _parse_captures(
            _filter_by_bounds(_filter_by_kind(captures, kinds), bounds),
            requested.drop("run_id"),
            kinds,
        )
        ledgers = {
            k: PageLedger(spark, stores[k], ledger_paths[k], parsed.schema)
            for k in kinds
        }
        if bounds.first_run is not None:
            append_pages_by_kind(ledgers, parsed, bounds.last_run - bounds.first_run)
        run_concurrently(
            spark,
            *(partial(commit_pending_batches, kind, ledgers[kind]) for kind in kinds),
        )
        return ledgers

    with staging_scope(spark) as workspace:
        new_captures = workspace.stage(_find_new_captures(captures, runs, ledger_paths))
        kind_groups = harvests.group_kinds_by_parser(list(stores))
        results = run_concurrently(
            spark,
            *(
                partial(ingest_kinds, kinds, new_captures, workspace)
                for kinds in kind_groups
            ),
        )
    return {kind: ledger for ledgers in results for kind, ledger in ledgers.items()}


def _find_new_captures(
    captures: DataFrame, runs: DataFrame, ledger_paths: Mapping[str, str]
) -> DataFrame:
    """Return the keys and ``collection`` of requested captures not yet in their kind's ledger."""
    capture_keys = stage(
        _filter_by_kind(captures, ledger_paths).select("capture_id", *_RUN_KEY)
    )
    requests = harvests.build_requests(runs, *ledger_paths, by=_RUN_KEY)
    requested = skew_join(capture_keys, requests, _RUN_KEY, salt_by=["capture_id"])
    return requested.join(
        read_known_captures(ledger_paths.values(), capture_keys), _CAPTURE_KEY, "anti"
    )


def _filter_by_kind(df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    # Unlike isin, equality predicates let Spark prune union branches that hold other kinds.
    return df.where(reduce(or_, (F.col("kind") == kind for kind in kinds)))


def _filter_by_bounds(captures: DataFrame, bounds: Row) -> DataFrame:
    """Filter on run and capture id ranges so Parquet can skip row groups outside ``bounds``."""
    return captures.where(
        F.col("run_id").between(bounds.first_run, bounds.last_run)
        & F.col("capture_id").between(bounds.first_capture, bounds.last_capture)
    )


def _parse_captures(
    captures: DataFrame, requested: DataFrame, kinds: list[str]
) -> DataFrame:
    parsed = harvests.parse_kind(
        prefilter_by_bitmap(captures, requested, "capture_id"), kinds[0]
    )
    if len(kinds) == 1:
        return deduplicate_captures(parsed).join(requested.drop("kinds"), "capture_id")
    # Each kind has its own ledger, so rows of different kinds are never duplicates.
    pages = parsed.dropDuplicates(_CAPTURE_KEY).join(requested, "capture_id")
    return pages.where("array_contains(kinds, kind)").drop("kinds")


def _commit_batch(
    ledger: PageLedger, batch_id: int, kind: str, templates: DataFrame
) -> None:
    batch_pages = ledger.pages(batch_id)
    quarantine_path = f"{ledger.output}/quarantine"

    def write_records(draft_path: str) -> None:
        pages_to_append = (
            _update_page_numbers(ledger, batch_id, kind, templates)
            if kind in JSON_KINDS
            else batch_pages
        )
        ledger.store.append(
            harvests.extract_records(pages_to_append, kind),
            draft_path,
            ledger.records_path,
        )

    def write_rejects() -> None:
        versions.publish_if_absent(
            harvests.extract_rejects(batch_pages, kind), quarantine_path, batch_id
        )

    with versions.draft(ledger.spark, ledger.records_path, batch_id) as draft_path:
        run_concurrently(
            ledger.spark, partial(write_records, draft_path), write_rejects
        )


def _update_page_numbers(
    ledger: PageLedger, batch_id: int, kind: str, templates: DataFrame
) -> DataFrame:
    """Supersede records of dropped or renumbered pages; return pages with a new page number."""
    batch_pages = ledger.pages(batch_id)
    affected_runs = batch_pages.where("usable").select("run_id").distinct()
    previous_pages, previous_positions = ledger.history(batch_id, affected_runs)
    known_pages = previous_pages.unionByName(batch_pages)
    if ledger.moves(batch_id) is None:
        links, affected_positions = (
            skew_join(df, affected_runs, ["run_id"], "semi", salt_by=["capture_id"])
            for df in (previous_pages.drop("items"), previous_positions)
        )
        reachable = cursors.follow_cursor(
            links.unionByName(batch_pages.drop("items")), templates
        )
        retained = (
            cursors.limit_to_page_budget(reachable)
            if kind == "root_comment"
            else reachable
        )
        ledger.enter_moves(
            cursors.find_moved_pages(retained, affected_positions), batch_id
        )
    moved_pages = ledger.moves(batch_id)
    superseded_pages = moved_pages.where("had_place")
    if batch_id and not superseded_pages.isEmpty():
        ledger.supersede(
            stage(
                previous_positions.join(
                    superseded_pages, ["run_id", "capture_id"], "semi"
                )
            ),
            batch_id,
        )
    new_positions = moved_pages.where("page_no IS NOT NULL").select(
        "capture_id", "page_no"
    )
    return known_pages.join(new_positions, "capture_id")
