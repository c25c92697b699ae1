"""Split potentially huge groups into tiles so that each task compares only two bounded tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_count(row_count_col: str, rows_per_tile: int) -> Column:
    """Return the number of tiles that a group needs, given the column holding its row count."""
    return F.ceil(F.col(row_count_col) / rows_per_tile)


def replicate_to_tile_pairs(df: DataFrame, num_partner_tiles: Column) -> DataFrame:
    """Replicate each row to pair its ``tile`` with every tile numbered below ``num_partner_tiles``.

    A tile pair is keyed by ``low`` and ``high``, the indices of its two tiles.
    """
    replicated = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_partner_tiles - 1))
    )
    pair_key_cols = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    return replicated.withColumns(pair_key_cols).drop("partner")
