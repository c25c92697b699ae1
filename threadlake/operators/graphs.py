"""Graph algorithms over edge tables, with no limit on path length.

Each iteration is staged to shared storage, which truncates lineage and tolerates executor loss.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from threadlake.operators.skew import skew_join
from threadlake.settings import get_max_group_rows
from threadlake.sources.scratch import Workspace, stage

_HOPS_SCHEMA = pa.schema({"node": pa.string(), "hops": pa.int32()})
# The PageRank steps between two writes reuse a single shuffle of the edges.
_STEPS_PER_WRITE = 4


def rank_chain_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Follow ``links(node, successor)`` from ``start_nodes(node)``; return ``(node, start, step)``.

    Each node has at most one successor. Pointer doubling ranks a chain of n nodes in log2(n)
    iterations. If a chain contains a cycle, only the first visit to each node is kept.
    """
    with Workspace(start_nodes.sparkSession) as workspace:
        visited = start_nodes.selectExpr("node", "node AS start", "0L AS step")
        pointers, stride = workspace.stage(links), 1
        while True:
            successors = visited.join(pointers, "node").selectExpr(
                "successor AS node", "start", f"step + {stride} AS step"
            )
            grouped_visits = visited.unionByName(successors).groupBy("node", "start")
            visited, max_step = workspace.stage_measured(
                grouped_visits.agg(F.min("step").alias("step")), F.max("step")
            )
            stride *= 2
            if (max_step or 0) < stride - 1:
                return stage(visited)
            next_pointers = pointers.selectExpr(
                "node AS successor", "successor AS target"
            )
            doubled = skew_join(
                pointers, next_pointers, ["successor"], salt_by=["node"]
            )
            pointers = workspace.stage(
                doubled.selectExpr("node", "target AS successor")
            )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node in ``nodes(node, parent)``; return ``(node, top, depth)``.

    A root (``top``) has a null parent, and every non-null parent must exist as a node. Nodes in or
    below a cycle have no root and are excluded. Pointer jumping resolves depth d in log2(d)
    iterations, each of which updates only the unresolved nodes.
    """
    with Workspace(nodes.sparkSession) as workspace:
        state = workspace.stage(
            nodes.selectExpr(
                "node",
                "coalesce(parent, node) AS top",
                "IF(parent IS NULL, 0L, 1L) AS depth",
                "parent IS NULL AS settled",
            )
        )
        resolved_dfs, newly_resolved = [state.where("settled")], True
        while newly_resolved:
            unresolved = state.where("NOT settled")
            ancestors = reduce(
                DataFrame.unionByName, resolved_dfs, unresolved
            ).selectExpr(
                "node AS top", "top AS higher", "depth AS further", "settled AS arrived"
            )
            next_state = skew_join(
                unresolved, ancestors, ["top"], salt_by=["node"]
            ).selectExpr(
                "node",
                "higher AS top",
                "depth + further AS depth",
                "arrived AS settled",
            )
            state, newly_resolved = workspace.stage_measured(
                next_state, F.count_if("settled")
            )
            resolved_dfs.append(state.where("settled"))
        return stage(reduce(DataFrame.unionByName, resolved_dfs).drop("settled"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for undirected ``edges(source, target)``.

    The leader is the smallest node in the component and has no row of its own. This alternates
    the large-star and small-star steps of Kiveris et al. (2014). Between rounds, each task runs
    union-find on a bounded block of edges, which eliminates most iterations.
    """
    links = edges.where("source <> target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS leader"
    )
    schema = to_arrow_schema(links.schema)
    block_size = get_max_group_rows(edges.sparkSession)
    with Workspace(edges.sparkSession) as workspace:
        while True:
            links, link_count = workspace.stage_measured(links, F.count("*"))
            if link_count <= block_size:
                return stage(_map_blocks(links.coalesce(1), _union_find_block, schema))
            partitioned = links.repartition(-(-link_count // block_size), "node")
            links = workspace.stage(
                _map_blocks(partitioned, _union_find_block, schema).distinct()
            )
            if _is_star_forest(links):
                return stage(links)
            links = _small_star(workspace.stage(_large_star(links))).distinct()


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from ``start_nodes(node)``.

    Runs a breadth-first search over ``edges(source, target)``, joining only the frontier and
    staging only newly discovered nodes. Once the remaining edge count fits in one block, a single
    task finishes the search, so long chains do not cost one iteration per hop.
    """
    block_size = get_max_group_rows(edges.sparkSession)
    with Workspace(edges.sparkSession) as workspace:
        edges = edges.selectExpr("source AS node", "target").distinct()
        edges, remaining_count = workspace.stage_measured(edges, F.count("*"))
        frontier = workspace.stage(
            start_nodes.distinct().selectExpr("node", "0 AS hops")
        )
        expanded = frontier.limit(0)
        if remaining_count > block_size:
            degrees = workspace.stage(edges.groupBy("node").count())
        while remaining_count > block_size:
            out_edges = skew_join(
                edges, frontier, ["node"], salt_by=["target"], key_counts=degrees
            )
            targets = out_edges.groupBy(
                F.expr("target AS node"), F.expr("hops + 1 AS hops")
            ).count()
            targets, traversed_count = workspace.stage_measured(targets, F.sum("count"))
            expanded = expanded.union(frontier)
            if not traversed_count:
                return stage(expanded)
            frontier = workspace.stage(
                targets.drop("count").join(expanded, "node", "anti")
            )
            remaining_count -= traversed_count
        remaining_edges = workspace.stage(
            edges.join(expanded, "node", "anti").join(frontier, "node", "left")
        )
        remaining_distances = _map_blocks(
            remaining_edges.coalesce(1), _dijkstra_block, _HOPS_SCHEMA
        )
        distances = expanded.union(frontier).union(remaining_distances)
        return stage(distances.groupBy("node").agg(F.min("hops").alias("hops")))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score, incoming)`` for ``edges(source, target, weight)``, one edge per pair.

    Scores propagate along edges in proportion to weight, and the remaining (teleport) mass is
    redistributed uniformly. ``incoming`` is the node's weighted in-degree.

    A node's final score is the sum of the mass it receives from each iteration's teleport.
    Propagation is linear, so the joins do not need a global aggregation after every iteration:
    a unit mass is propagated, and the teleport weights are derived afterwards from per-step totals.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.stage(edges)
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
        )
        weight_sums = [F.sum(name).alias(name) for name in ("outgoing", "incoming")]
        nodes = workspace.stage(endpoints.groupBy("node").agg(*weight_sums))
        transitions = skew_join(
            edges.withColumnRenamed("source", "node"),
            nodes,
            ["node"],
            salt_by=["target"],
        )
        transitions = transitions.selectExpr(
            "node", "target", f"{damping}D * weight / outgoing AS share"
        )
        propagated = _propagate_teleport_mass(
            nodes, workspace.stage(transitions), iterations, workspace
        )

        mass_by_step = dict(propagated.groupBy("steps").sum("mass").collect())
        teleport_weights = []
        for _ in range(iterations + 1):
            retained_mass = sum(
                weight * mass_by_step.get(step, 0)
                for step, weight in enumerate(teleport_weights, 1)
            )
            teleport_weights.insert(0, (1 - retained_mass) / mass_by_step.get(0, 1))
        score = F.sum(F.col("mass") * F.get(F.lit(teleport_weights), "steps")).alias(
            "score"
        )
        return stage(
            propagated.groupBy("node").agg(score).join(nodes.drop("outgoing"), "node")
        )


def _propagate_teleport_mass(
    nodes: DataFrame, transitions: DataFrame, num_steps: int, workspace: Workspace
) -> DataFrame:
    """Start each node with unit ``mass`` and return the distribution at steps 0 to ``num_steps``."""
    step_mass = nodes.selectExpr("node", "1D AS mass", "0 AS steps")
    staged_dfs, pending_dfs = [step_mass], []
    # Each step's result is both written and joined again. Explicitly adding the null filter that
    # the join would infer makes the two plans identical, so Spark computes the step only once.
    transitions = transitions.where("target IS NOT NULL")
    degrees = workspace.stage(transitions.groupBy("node").count())
    for step in range(1, num_steps + 1):
        step_mass = (
            skew_join(
                transitions, step_mass, ["node"], salt_by=["target"], key_counts=degrees
            )
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(share * mass) AS mass"), F.expr(f"{step} AS steps"))
        )
        pending_dfs.append(step_mass)
        if step % _STEPS_PER_WRITE == 0 or step == num_steps:
            staged_dfs.append(workspace.stage(reduce(DataFrame.union, pending_dfs)))
            step_mass = staged_dfs[-1].where(f"steps = {step}")
            pending_dfs = []
    return reduce(DataFrame.union, staged_dfs)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its current leader."""
    min_leaders = links.groupBy("node").agg(F.min("leader").alias("lowest"))
    joined = skew_join(
        links,
        min_leaders.toDF("leader", "lowest"),
        ["leader"],
        "left",
        salt_by=["node"],
    )
    return joined.selectExpr("node", "coalesce(lowest, leader) AS leader").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other leaders to its smallest leader."""
    min_leaders = links.groupBy("node").agg(F.min("leader").alias("lowest"))
    joined = skew_join(links, min_leaders, ["node"], salt_by=["leader"])
    return joined.selectExpr(
        "IF(leader = lowest, node, leader) AS node", "lowest AS leader"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one leader and no leader has a leader of its own."""
    roles = links.selectExpr(
        "stack(2, node, 1, 0, leader, 0, 1) AS (id, follows, leads)"
    )
    role_counts = roles.groupBy("id").agg(F.expr("sum(follows) + max(leads) AS roles"))
    return role_counts.where("roles > 1").isEmpty()


def _map_blocks(
    df: DataFrame, solver: Callable[[list[tuple]], dict], schema: pa.Schema
) -> DataFrame:
    """Apply ``solver`` to bounded blocks of each partition; emit its dicts as key/value columns."""
    block_size = get_max_group_rows(df.sparkSession)

    def solve_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        while block := list(islice(rows, block_size)):
            result = solver(block)
            yield pa.record_batch([list(result), list(result.values())], schema=schema)

    # Sort so that blocks are deterministic across task retries. Otherwise the next stage could mix
    # partial output from two different attempts and produce an incorrect result.
    sorted_df = df.sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(solve_blocks, from_arrow_schema(schema))


def _union_find_block(links: list[tuple[str, str]]) -> dict[str, str]:
    """Use union-find to map each node to the smallest node connected to it within this block."""
    parents = {}

    def find(node: str) -> str:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for link in links:
        min_root, max_root = sorted(map(find, link))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find(node) for node in parents}


def _dijkstra_block(edges: list[tuple[str, str, int | None]]) -> dict[str, int]:
    """Run Dijkstra's algorithm on this block's edges from all sources with a known hop count."""
    adjacency = defaultdict(list)
    for source, target, _ in edges:
        adjacency[source].append(target)
    queue = sorted({(hops, source) for source, _, hops in edges if hops is not None})
    distances = {}
    while queue:
        hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = hops
            for target in adjacency[node]:
                heapq.heappush(queue, (hops + 1, target))
    return distances
