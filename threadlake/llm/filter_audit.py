"""Measure the overlap between a cleaning pipeline's filters and the effect of each filter order.

Each filter runs once and writes a table of the ids that fail it. The audit uses those tables
instead of rerunning the filters. The set of filters applied so far is a *prefix*, encoded as a
bitmask because their order does not affect which documents pass. The metrics are computed as:

- documents that pass a prefix: all documents, anti-joined with the table of each filter in it;
- removals by the next filter: those documents, semi-joined with that filter's table;
- redundant failures: that filter's table, semi-joined with the tables of the prefix;
- label losses: the removals among documents semi-joined with a label's ids.

All prefixes are evaluated in the same joins. Ids are shuffled before they are paired with prefixes
and aggregated right after, so the (id, prefix) pairs are never materialized, sorted or shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import islice, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlake.llm.tables import text_or_empty
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import Workspace, new_app_temp_path, stage

# Caps the size of the broadcast steps table at all permutations of eight filters.
_MAX_ORDERS = 40_320
_NULL_ID_SENTINEL = -(2**63)


def write_failing_ids(
    documents: DataFrame, filters: Mapping[str, Column], output: str | None = None
) -> dict[str, DataFrame]:
    """Write the ``doc_id`` of the rows that match each named failure condition.

    All conditions are evaluated in one scan. The n-th is written to ``<output>/filter=<n>``.
    Without ``output``, the data goes to a temporary path that lasts until the application ends.
    A condition that evaluates to null is not a failure.
    """
    spark = documents.sparkSession
    path = output or new_app_temp_path(spark)
    failed_filters = F.array(
        *(F.when(condition, i) for i, condition in enumerate(filters.values()))
    )
    failures = documents.select(
        F.col("doc_id").cast("long"), F.explode_outer(failed_filters).alias("filter")
    )
    failures.where("filter IS NOT NULL").write.partitionBy("filter").parquet(path)
    stored = spark.read.schema("doc_id BIGINT, filter INT").parquet(path)
    return {
        name: stored.where(f"filter = {i}").select("doc_id")
        for i, name in enumerate(filters)
    }


def find_exact_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Stage and return the ``doc_id`` of each row with the same text as a row with a smaller id.

    Null text is treated as an empty string. Rows with a null id are ignored.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", text_or_empty())
    with Workspace(documents.sparkSession) as workspace:
        digests = workspace.stage(
            texts.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest")
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
        duplicate_groups = workspace.stage(groups.where("count > 1"))
        duplicates = skew_join(
            digests,
            duplicate_groups,
            ["digest"],
            salt_by=["doc_id"],
            key_counts=duplicate_groups,
        )
        return stage(duplicates.where("doc_id > first").select("doc_id"))


def audit_filter_orders(
    population: DataFrame,
    failing_ids: Mapping[str, DataFrame],
    labelled_ids: Mapping[str, DataFrame] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute per-step metrics for each filter order and each part of ``population(doc_id, part)``.

    ``failing_ids`` and ``labelled_ids`` map names to tables of ``doc_id``. ``orders`` defaults to
    all permutations of the filters. Each output row has ``part``, ``filter_order`` (filter names),
    a 1-based ``step``, the step's ``filter``, and these document counts, including zeros:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: fail the step's filter but were removed by an earlier step;
    - ``unique_fails``: fail only the step's filter;
    - ``<label>_lost`` for each label: have that label and are removed by the step;
    - ``shapley``: the filter's ``removed`` count, summed over all orders.

    Every population row is counted, and a null ``part`` forms its own group. Rows with the same id
    share their failures and labels, as do all rows with a null id. Duplicate ids in the failure and
    label tables count once; ids outside the population and other columns are ignored. An empty
    population returns no rows.
    """
    filter_names, labelled_ids = list(failing_ids), labelled_ids or {}
    steps = _steps(
        filter_names, permutations(filter_names) if orders is None else orders
    )
    full_mask = 2 ** len(filter_names) - 1
    transitions = set(zip(steps["prefix"].to_pylist(), steps["bit"].to_pylist()))
    transitions |= {(full_mask ^ (1 << i), 1 << i) for i in range(len(filter_names))}

    failure_tables = [_ids(failing_ids[name]) for name in filter_names]
    members = _ids(population, "part")
    cohorts = [
        members,
        *(members.join(_ids(ids), "doc_id", "semi") for ids in labelled_ids.values()),
    ]
    members = stage(_union_with_tags(cohorts, "cohort", range(len(cohorts))))
    counts = _count_transitions(members, failure_tables, sorted(transitions))

    filter_window = Window.partitionBy("part", "bit")
    removed_if_last = F.expr(f"IF(prefix + bit = {full_mask}, removed, NULL)")
    loss_columns = {
        f"{label}_lost": cohort for cohort, label in enumerate(labelled_ids, 1)
    }
    transition_metrics = counts.groupBy("part", "prefix", "bit").agg(
        *(
            _sum_measure(measure, 0).alias(measure)
            for measure in ("kept", "removed", "redundant")
        ),
        *(
            _sum_measure("removed", cohort).alias(name)
            for name, cohort in loss_columns.items()
        ),
    )
    return (
        transition_metrics.withColumn(
            "unique_fails", F.max(removed_if_last).over(filter_window)
        )
        .join(
            F.broadcast(population.sparkSession.createDataFrame(steps)),
            ["prefix", "bit"],
        )
        .withColumn("shapley", F.sum("removed").over(filter_window))
        .select(
            *("part", "filter_order", "step", "filter", "kept", "removed", "redundant"),
            *("unique_fails", *loss_columns, "shapley"),
        )
    )


def _steps(filter_names: list[str], orders: Iterable[Sequence[str]]) -> pa.Table:
    """Build one row per order and step, with the preceding ``prefix`` and the filter's ``bit``."""
    orders = list(dict.fromkeys(map(tuple, islice(orders, _MAX_ORDERS + 1))))
    if not 0 < len(orders) <= _MAX_ORDERS or not 0 < len(filter_names) < 63:
        raise ValueError(f"audit 1 to {_MAX_ORDERS} orders of 1 to 62 filters")
    steps = []
    for order in orders:
        if not order or len(set(order) & set(filter_names)) != len(order):
            raise ValueError(
                f"an order names some of the filters {filter_names}, each once: {order}"
            )
        prefix = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filter_names.index(name)
            steps.append((order, pa.scalar(step, pa.int32()), name, prefix, bit))
            prefix |= bit
    columns = [list(column) for column in zip(*steps)]
    return pa.table(columns, ["filter_order", "step", "filter", "prefix", "bit"])


def _count_transitions(
    members: DataFrame,
    failure_tables: list[DataFrame],
    transitions: list[tuple[int, int]],
) -> DataFrame:
    """Count the documents kept, removed and redundantly failed at each transition.

    A transition adds one filter's bit to a prefix. Returns
    ``(part, cohort, prefix, bit, measure, count)``.
    """
    bits = [1 << i for i in range(len(failure_tables))]
    failures = _union_with_tags(failure_tables, "failed_bit", bits).toDF(
        "failed_id", "failed_bit"
    )
    # Hash joins avoid sorting the pairs; only one partition of each id table is held in memory.
    failures = failures.hint("shuffle_hash")
    id_matches = F.col("doc_id") == F.col("failed_id")
    # An equality test would make the bit a join key and force a shuffle of the pairs.
    fails_next = id_matches & F.expr("bit & failed_bit <> 0")
    exploded_transitions = F.expr(
        f"inline(array({', '.join(f'({p}L, {b}L)' for p, b in transitions)}))"
    )
    exploded_transitions = exploded_transitions.alias("prefix", "bit")

    members = members.repartition("doc_id")
    failing_any = members.join(failures, id_matches, "semi")
    passing_prefix = failing_any.select("*", exploded_transitions)
    for bit, table in zip(bits, failure_tables):
        failed_ids = table.toDF("failed_id").hint("shuffle_hash")
        passing_prefix = passing_prefix.join(
            failed_ids, id_matches & F.expr(f"prefix & {bit} <> 0"), "anti"
        )
    failing_next = failing_any.select("*", exploded_transitions).join(
        failures, fails_next, "semi"
    )
    fails_prefix = id_matches & F.expr("prefix & failed_bit <> 0")
    measures = {
        "kept": passing_prefix.where("cohort = 0").join(failures, fails_next, "anti"),
        "removed": passing_prefix.join(failures, fails_next, "semi"),
        "redundant": failing_next.where("cohort = 0").join(
            failures, fails_prefix, "semi"
        ),
    }
    measure_counts = [
        df.groupBy("part", "cohort", "prefix", "bit").count()
        for df in measures.values()
    ]

    # Documents that fail no filter pass every prefix, so count them once, not per transition.
    population = members.where("cohort = 0")
    passing_all = population.join(failures, id_matches, "anti").withColumn(
        "count", F.lit(1)
    )
    zero_counts = population.withColumn("count", F.lit(0))
    always_kept = (
        passing_all.union(zero_counts)
        .groupBy("part", "cohort")
        .agg(F.sum("count").alias("count"))
    )
    return _union_with_tags(
        [*measure_counts, always_kept.select("*", exploded_transitions)],
        "measure",
        [*measures, "kept"],
    )


def _ids(table: DataFrame, *extra_columns: str) -> DataFrame:
    return table.selectExpr(
        f"coalesce(bigint(doc_id), {_NULL_ID_SENTINEL}L) AS doc_id", *extra_columns
    )


def _union_with_tags(
    tables: Iterable[DataFrame], tag_column: str, tags: Iterable
) -> DataFrame:
    tagged = (
        table.withColumn(tag_column, F.lit(tag))
        for table, tag in zip(tables, tags, strict=True)
    )
    return reduce(DataFrame.unionByName, tagged)


def _sum_measure(measure: str, cohort: int) -> Column:
    return F.expr(f"sum(IF(measure = '{measure}' AND cohort = {cohort}, count, 0))")
