"""Exact top-k item retrieval for a latent factor model, without scoring every user-item pair.

A rating is bounded by the product of the two factors' norms. Items are therefore scanned in blocks
by descending norm, and a user is pruned once the next block cannot improve their current top k
(Teflioudi et al., 2015). Popular items have the largest norms, so most users need few blocks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.operators.records import top_n_per_group
from threadlake.sources.scratch import stage

_NORM = "sqrt(aggregate(factors, 0D, (sum, factor) -> sum + double(factor) * factor))"
_ROUNDING = 1e-9
_RATINGS_AT_ONCE = 2**21
_OFFERS = pa.list_(pa.struct({"item": pa.int32(), "rating": pa.float64()}))


def recommend_top_k(
    users: DataFrame,
    items: DataFrame,
    known: DataFrame,
    places: int,
    block_items: int = 2**17,
) -> DataFrame:
    """Return ``(user, item, rating)`` for each user's top ``places`` items not in ``known``.

    The inputs are ``users(user, factors, count)``, where ``count`` is the user's number of rows in
    ``known(user, item)``, and ``items(item, factors)``. ``block_items`` caps the items per broadcast.
    """
    remaining = items.withColumn("norm", F.expr(_NORM))
    finished = []
    carried_over = []
    while True:
        block = remaining.orderBy(F.desc("norm"), "item").limit(block_items).toArrow()
        block_broadcast = users.sparkSession.sparkContext.broadcast(
            block.sort_by("item")
        )
        candidates = users.select(
            "user", F.inline_outer(_offers(block_broadcast, places))
        ).dropna()
        rated = reduce(
            DataFrame.union,
            [candidates.join(known, ["user", "item"], "anti"), *carried_over],
        )
        top_k = stage(
            top_n_per_group(rated, ["user"], [F.desc("rating"), "item"], places)
        )
        block_broadcast.destroy()
        if len(block) == block_items:
            last_norm, last_item = (
                F.lit(block[name][-1].as_py()) for name in ("norm", "item")
            )
            exceeds_bound = F.col("rating") > F.expr(_NORM) * last_norm * (
                1 + _ROUNDING
            )
            kth_ratings = users.join(
                top_k.where(F.col("place") == places), "user", "left"
            )
            users = stage(
                kth_ratings.where(~exceeds_bound.eqNullSafe(True)).select(
                    *users.columns
                )
            )
        if len(block) < block_items or users.isEmpty():
            return reduce(DataFrame.union, [*finished, top_k]).drop("place")
        finished.append(top_k.join(users, "user", "anti"))
        carried_over = [top_k.drop("place").join(users, "user", "semi")]
        remaining = remaining.where(
            (F.col("norm") < last_norm)
            | (F.col("norm") == last_norm) & (F.col("item") > last_item)
        )


def _offers(block: Broadcast, places: int) -> Column:
    """Return a block's top items per user, enough to leave ``places`` after dropping known items."""

    @F.arrow_udf(from_arrow_type(_OFFERS))
    def select_candidates(factors: pa.Array, counts: pa.Array) -> pa.Array:
        user_factors = _to_matrix(factors, len(factors), -1)
        item_factors = _to_matrix(block.value["factors"], -1, user_factors.shape[1])
        item_ids = block.value["item"].to_numpy()
        known_counts = iter(counts.to_pylist())
        candidates = []
        batch_size = _RATINGS_AT_ONCE // (len(item_ids) + 1) + 1
        for start in range(0, len(user_factors), batch_size):
            for ratings in user_factors[start : start + batch_size] @ item_factors.T:
                limit = min(places + next(known_counts), len(item_ids))
                top_with_ties = np.flatnonzero(
                    ratings >= np.partition(ratings, -limit)[-limit:][:1]
                )
                top_indices = top_with_ties[
                    np.argsort(-ratings[top_with_ties], kind="stable")[:limit]
                ]
                candidates.append(
                    list(
                        zip(
                            item_ids[top_indices].tolist(),
                            ratings[top_indices].tolist(),
                        )
                    )
                )
        return pa.array(candidates, _OFFERS)

    return select_candidates("factors", "count")


def _to_matrix(factors: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(factors), np.float64).reshape(shape)
