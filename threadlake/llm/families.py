"""Exact links within families of documents, each family being treated once.

A family is cut into bounded *tiles* of texts. One that fits a single tile is settled in one task.
In a larger one, most pairs must never be looked at, and groups need only enough links to hold
together, so:

1. Shingles that only one member holds are replaced by their number. Members that then agree form
   a *class*, and only one of them goes on.
2. A class is listed under its rarest shingles, as many as it can miss and still link (the prefix
   filter of Xiao et al., 2008). Each listing has a *reach*: the size of the largest partner that it
   could link with if this were the first shingle that they share.
3. Every class tries the most promising entries of its lists, which joins up the near copies.
4. Near misses reach none of the others, so counting alone drops them. Whatever is left is compared
   across groups in bounded tiles, until no pair remains that could link. Nothing is capped.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlake.llm import shingles
from threadlake.llm.batches import CHUNK_BYTES, map_chunks, release_memory, splitmix64
from threadlake.operators.graphs import connected_components
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import Workspace

_LOG = logging.getLogger(__name__)
_FIRST_PARTNERS, _PARTNER_GROWTH = 8, 16
# Sending a class to a meeting costs about as much as screening this many pairs there.
_PAIRS_PER_MEMBER = 200
_BOUNDS_SQL = """
    struct(
        min(IF(hosts, size, NULL)) AS host_size, max(IF(hosts, reach, NULL)) AS host_reach,
        min(IF(visits, size, NULL)) AS guest_size, max(IF(visits, reach, NULL)) AS guest_reach)"""


@dataclass(frozen=True)
class FamilySearch:
    """Finds verified links that connect all that the true links within families connect."""

    space: Workspace
    percent: int
    width: int
    tile_rows: int

    def in_small_families(self, tiles: DataFrame) -> DataFrame:
        """Return ``(source, target)`` for tiles of ``members`` that each hold a whole family."""
        percent, width = self.percent, self.width

        def link(tile: pa.RecordBatch) -> list:
            ids, texts = tile["members"].flatten().flatten()
            sketches = shingles.build_sketches(
                list(shingles.hash_shingles(texts, width))
            )
            spelled = cache(
                lambda place: shingles.shingle_set(texts[place].as_py(), width)
            )
            groups, links = np.arange(len(ids)), []
            for one, possible in enumerate(
                shingles.compute_candidate_mask(sketches, sketches, percent)
            ):
                for other in np.flatnonzero(possible[:one]).tolist():
                    if groups[one] != groups[other]:
                        if shingles.meets_jaccard_threshold(
                            spelled(one), spelled(other), percent
                        ):
                            groups[groups == groups[one]] = groups[other]
                            links.append((one, other))
            return [
                ids.take(ends)
                for ends in np.array(links, np.int64).reshape(-1, 2).T.copy()
            ]

        return _flat_map_rows(
            tiles.select("members"), link, "source BIGINT, target BIGINT"
        )

    def in_large_families(self, tiles: DataFrame) -> DataFrame:
        """Return ``(source, target)`` for ``tiles(family, tile, members)``."""
        profiles = self.space.stage(self._profiles(tiles))
        described = F.min_by(F.struct("node", "size", "shared", "prefix"), "node")
        classes = self.space.stage(
            profiles.groupBy("family", "fingerprint")
            .agg(described.alias("first"), F.count("*").alias("count"))
            .select("family", "fingerprint", "count", "first.*")
        )
        links = self._between_classes(classes, profiles)

        # The members of a class are as close to each other, and to anyone else, as its first one.
        ends = links.selectExpr(
            "stack(2, source, target, target, source) AS (node, partner)"
        )
        partners = ends.groupBy("node").agg(F.min("partner").alias("partner"))
        is_tight = f"100 * shared >= {self.percent} * (2 * size - shared)"
        targets = self.space.stage(
            classes.where("count > 1")
            .join(partners, "node", "left")
            .selectExpr(
                "fingerprint", "count", f"IF({is_tight}, node, partner) AS target"
            )
            .where("target IS NOT NULL")
        )
        members = profiles.selectExpr("fingerprint", "node AS source")
        pairs = skew_join(
            members, targets, ["fingerprint"], salt_by=["source"], key_counts=targets
        )
        links = links.union(self._verified(pairs.where("source <> target"), profiles))
        return links.selectExpr("source_id AS source", "target_id AS target")

    def _profiles(self, tiles: DataFrame) -> DataFrame:
        """Describe each text that shares enough of its shingles to link at all, as a ``node``."""
        percent, width = self.percent, self.width

        def token_sets(tile: pa.RecordBatch) -> list[np.ndarray]:
            family = splitmix64(tile["family"].to_numpy().view(np.uint64))
            texts = tile["members"].flatten().field("text")
            return [own ^ family for own in shingles.hash_shingles(texts, width)]

        def count(tile: pa.RecordBatch) -> list:
            tokens, holders = np.unique(
                np.concatenate(token_sets(tile)), return_counts=True
            )
            return [
                pa.repeat(tile["tile"][0], len(tokens)),
                tokens.view(np.int64),
                holders,
            ]

        def describe(tile: pa.RecordBatch) -> list:
            tokens, holders = (
                column.to_numpy() for column in tile["counts"].flatten().flatten()
            )
            rows = []
            for member, own in zip(tile["members"].flatten(), token_sets(tile)):
                places = np.searchsorted(tokens, own.view(np.int64)) % len(tokens)
                places = np.sort(places[tokens[places] == own.view(np.int64)])
                spare = len(places) + (-percent * len(own)) // 100
                if len(own) and spare >= 0:
                    prefix = tokens[
                        places[np.argsort(holders[places], stable=True)[: spare + 1]]
                    ]
                    fingerprint = xxhash.xxh3_128_digest(tokens[places], seed=len(own))
                    facts = (
                        len(own),
                        len(places),
                        fingerprint,
                        prefix,
                        shingles.parity_bitmap(own),
                    )
                    rows.append(
                        (tile["family"][0].as_py(), *member.as_py().values(), *facts)
                    )
            return [[row[column] for row in rows] for column in range(8)]

        held = self.space.stage(
            _flat_map_rows(tiles, count, "tile BIGINT, token BIGINT, holders BIGINT")
        )
        totals = F.sum("holders").alias("holders"), F.count("*").alias("count")
        shared = self.space.stage(
            held.groupBy("token").agg(*totals).where("holders > 1")
        )
        counts = (
            skew_join(
                held.drop("holders"),
                shared,
                ["token"],
                salt_by=["tile"],
                key_counts=shared,
            )
            .groupBy("tile")
            .agg(F.expr("sort_array(collect_list(struct(token, holders))) AS counts"))
        )
        schema = """family BIGINT, doc_id BIGINT, text BINARY, size BIGINT, shared BIGINT,
            fingerprint BINARY, prefix ARRAY<BIGINT>, bitmap BINARY"""
        profiles = _flat_map_rows(
            tiles.join(counts.hint("merge"), "tile"), describe, schema
        )
        return profiles.withColumn("node", F.monotonically_increasing_id())

    def _between_classes(self, classes: DataFrame, profiles: DataFrame) -> DataFrame:
        reach = (
            f"(shared - pos) * {100 + self.percent} DIV {self.percent} - size AS reach"
        )
        listings = classes.selectExpr(
            "*", "posexplode(prefix) AS (pos, meeting)"
        ).selectExpr("family", "meeting", "node", "size", reach)
        # The smaller of two linked classes reaches its own size; a list needs such a host.
        best = F.expr("max(struct(reach - size AS slack, node, size, reach)) AS pivot")
        pivots = self.space.stage(
            listings.groupBy("meeting")
            .agg(best, F.count("*").alias("count"))
            .where("count > 1 AND pivot.slack >= 0")
        )
        seats = self.space.stage(self._with(listings, pivots))
        tries = (
            seats.where(
                "node <> pivot.node AND size <= pivot.reach AND pivot.size <= reach"
            )
            .groupBy("node")
            .agg(F.expr("array(max(pivot).node, max_by(pivot.node, reach)) AS targets"))
            .selectExpr("node AS source", "explode(array_distinct(targets)) AS target")
        )
        links = self._verified(tries, profiles)
        partners = _FIRST_PARTNERS
        seats = seats.selectExpr(
            "* EXCEPT (pivot)", "reach >= size AS hosts", "true AS visits"
        )
        while True:
            seats, left = self.space.stage_measured(
                self._unsettled(seats, links), F.count("*")
            )
            if not left:
                return links
            pairs, most = self._candidates(
                self._cheapest_meetings(seats), profiles, partners
            )
            if most:
                links = links.union(self._verified(pairs, profiles))
            if most < partners:
                return links
            # Only the guests that were cut short have anyone left to meet.
            waiting = pairs.where(F.col("place") == partners).selectExpr(
                "source AS node", "place"
            )
            seats = seats.drop("component").join(waiting, "node", "left")
            seats = seats.withColumn(
                "visits", F.expr("visits AND place IS NOT NULL")
            ).drop("place")
            partners *= _PARTNER_GROWTH

    def _unsettled(self, seats: DataFrame, links: DataFrame) -> DataFrame:
        """Keep the hosts and guests that a class of another ``component`` could still reach.

        Each meeting is split in two, so that hosts of its largest component receive only the
        guests from outside it.
        """
        leaders = connected_components(links.select("source", "target"))
        labelled = self.space.stage(
            seats.join(leaders, "node", "left").selectExpr(
                "* EXCEPT (leader)", "coalesce(leader, node) AS component"
            )
        )
        mains = self.space.stage(
            labelled.groupBy("meeting", "component")
            .count()
            .groupBy("meeting")
            .agg(
                F.max(F.struct("count", "component")).alias("main"),
                F.sum("count").alias("count"),
            )
            .where("count > main.count")
        )
        split = (
            self._with(labelled, mains)
            .withColumn("is_main", F.expr("component = main.component"))
            .withColumn("side", F.expr("explode(array(false, true))"))
            .withColumns(
                {
                    "meeting": F.xxhash64("meeting", "side"),
                    "hosts": F.expr("hosts AND is_main = side"),
                    "visits": F.expr("visits AND NOT (is_main AND side)"),
                }
            )
            .select(*labelled.columns)
        )
        bounds = self.space.stage(
            split.groupBy("meeting")
            .agg(F.expr(_BOUNDS_SQL).alias("bounds"), F.count("*").alias("count"))
            .select("meeting", "count", "bounds.*")
            .where("host_size <= guest_reach AND guest_size <= host_reach")
        )
        within_reach = {
            "hosts": F.expr("hosts AND size <= guest_reach AND reach >= guest_size"),
            "visits": F.expr("visits AND size <= host_reach AND reach >= host_size"),
        }
        kept = (
            self._with(split, bounds).withColumns(within_reach).where("hosts OR visits")
        )
        return kept.select(*labelled.columns)

    def _cheapest_meetings(self, seats: DataFrame) -> DataFrame:
        """Per family, hold each distinct meeting or a single one for all, whichever costs less.

        Long texts share hundreds of lists, and would otherwise meet again in each.
        """
        roles = F.bool_or("hosts").alias("hosts"), F.bool_or("visits").alias("visits")
        merged = seats.groupBy("family", "node", "component").agg(*roles)
        merged = merged.selectExpr("*", "family AS meeting", "true AS merged")
        plans = merged.union(
            seats.withColumn("merged", F.lit(False)).select(*merged.columns)
        )
        sizes = self.space.stage(
            plans.groupBy("family", "merged", "meeting")
            .agg(
                F.count_if("hosts").alias("n_hosts"),
                F.count_if("visits").alias("n_guests"),
                F.bit_xor(F.xxhash64("node", "hosts", "visits")).alias("company"),
                F.expr("min(component) < max(component) AS mixed"),
            )
            .where("mixed AND n_hosts > 0 AND n_guests > 0")
            .groupBy("family", "merged", "n_hosts", "n_guests", "company")
            .agg(
                F.min("meeting").alias("meeting"), F.expr("n_hosts + n_guests AS count")
            )
        )
        pairs = F.sum(F.col("n_hosts").cast("double") * F.col("n_guests"))
        cheapest = (
            sizes.groupBy("family", "merged")
            .agg((pairs + _PAIRS_PER_MEMBER * F.sum("count")).alias("cost"))
            .groupBy("family")
            .agg(F.expr("min(struct(cost, merged)).merged AS merged"))
        )
        chosen, work = self.space.stage_measured(
            skew_join(sizes, cheapest, cheapest.columns, "semi", salt_by=["meeting"]),
            F.array(F.sum("count").cast("double"), pairs),
        )
        _LOG.info(
            "seating %d classes to screen %d pairs", *(total or 0 for total in work)
        )
        key = ["family", "merged", "meeting"]
        return skew_join(plans, chosen, key, salt_by=["node"], key_counts=chosen)

    def _candidates(
        self, seats: DataFrame, profiles: DataFrame, most: int
    ) -> tuple[DataFrame, int]:
        """Pick up to ``most`` possible hosts per guest, and say the most that one of them got."""
        percent = self.percent

        def screen(meeting: pa.RecordBatch) -> list:
            members = meeting["members"].flatten()
            is_host = np.asarray(members.field("is_host"))
            guests, hosts = (
                [np.asarray(column) for column in members.filter(side).flatten()]
                for side in (~is_host, is_host)
            )
            possible = shingles.compute_candidate_mask(guests[2:4], hosts[2:4], percent)
            possible &= guests[1][:, None] != hosts[1]
            rows, columns = np.nonzero(possible & (possible.cumsum(axis=1) <= most))
            return [guests[0][rows], hosts[0][columns]]

        def tiles(side: str, is_own: str) -> str:
            count = f"ceil({side} / {self.tile_rows})"
            one = f"array(pmod(xxhash64(node), {count}))"
            every = f"sequence(0L, {count} - 1)"
            return f"explode(IF({is_own}, {one}, {every}))"

        member = F.struct("node", "component", "size", "bitmap", "is_host")
        meetings = (
            seats.join(profiles.select("node", "size", "bitmap"), "node")
            .withColumn(
                "is_host", F.expr("explode(array_distinct(array(hosts, NOT visits)))")
            )
            .withColumn("row", F.expr(tiles("n_hosts", "is_host")))
            .withColumn("column", F.expr(tiles("n_guests", "NOT is_host")))
            .groupBy("meeting", "row", "column")
            .agg(F.sort_array(F.collect_list(member)).alias("members"))
        )
        place = F.row_number().over(Window.partitionBy("source").orderBy("target"))
        pairs = _flat_map_rows(
            meetings.select("members"), screen, "source BIGINT, target BIGINT"
        )
        pairs = (
            pairs.distinct().withColumn("place", place).where(F.col("place") <= most)
        )
        pairs, highest = self.space.stage_measured(pairs, F.max("place"))
        return pairs, highest or 0

    def _verified(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep the pairs whose full sets of shingles, as words and not hashes, are close enough."""
        percent, width = self.percent, self.width
        names = ["source", "target", "source_id", "target_id"]

        def verify(chunk: pa.RecordBatch) -> list:
            spelled = lru_cache(4)(lambda text: shingles.shingle_set(text, width))
            texts = zip(
                chunk["source_text"].to_pylist(), chunk["target_text"].to_pylist()
            )
            close = [
                shingles.meets_jaccard_threshold(spelled(a), spelled(b), percent)
                for a, b in texts
            ]
            return chunk.select(names).filter(close).columns

        sources, targets = (
            profiles.selectExpr(
                f"node AS {end}", f"doc_id AS {end}_id", f"text AS {end}_text"
            )
            for end in ("source", "target")
        )
        pairs = self.space.stage(pairs.select("source", "target"))
        texts = skew_join(pairs, targets, ["target"], salt_by=["source"]).join(
            sources, "source"
        )
        schema = ", ".join(f"{name} BIGINT" for name in names)
        return self.space.stage(
            map_chunks(texts, verify, schema, sized_by="source_text")
        )

    @staticmethod
    def _with(seats: DataFrame, facts: DataFrame) -> DataFrame:
        """Join to the seats a table that has a row, with its ``count`` of them, per meeting."""
        return skew_join(
            seats, facts, ["meeting"], salt_by=["node"], key_counts=facts
        ).drop("count")


def _flat_map_rows(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Turn each row, which holds a whole tile, into the columns of ``schema``."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready, size = [], 0
            for place in range(len(batch)):
                ready.append(
                    pa.record_batch(compute(batch[place : place + 1]), schema=fields)
                )
                size += ready[-1].get_total_buffer_size()
                if size > CHUNK_BYTES or place == len(batch) - 1:
                    yield pa.concat_batches(ready)
                    ready, size = [], 0
            release_memory()

    return rows.mapInArrow(apply, declared)
