"""Prefilter large rows at scan time, before they are parsed or shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast at this many rows of two integers, regardless of the number of lookup keys.
_BITMAP_WORDS = 2**20


def prefilter_by_bitmap(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` may be in ``lookup_keys``, without shuffling ``df``.

    The keys are stored in a hashed bitmap, 64 consecutive keys per word. There are no false
    negatives. False positives increase as the bitmap fills and are left to a downstream exact join.
    """
    word_index = F.expr(
        f"pmod(xxhash64(shiftright(bigint({key}), 6)), {_BITMAP_WORDS})"
    )
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "semi")
