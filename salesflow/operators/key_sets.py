"""Filter a large table by a set of keys without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesflow.operators.joins import skew_join

MAX_RANGES = 16

# Number of id bins per power of two. Binning first limits the data collected to the driver.
BINS_PER_DOUBLING = 64

# Maximum number of 64-bit words in a bitmap filter, which limits the broadcast size.
SIEVE_WORDS = 2**20


def within_id_ranges(ids: DataFrame, column: str) -> Column:
    """Build a predicate covering the integers in ``column`` with up to `MAX_RANGES` ranges, skipping the widest gaps.

    It can be pushed down to the source, so a few old ids among recent ones do not force a scan of all ids in between.
    """
    magnitude = F.floor(
        F.log2(F.abs(F.col(column).cast("double")) + 1) * BINS_PER_DOUBLING
    )
    bins = (
        ids.dropna(subset=column)
        .groupBy(magnitude * F.signum(column))
        .agg(F.min(column), F.max(column))
    )
    bounds = sorted((low, high) for _, low, high in bins.collect())
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = sorted(indices_by_gap[: MAX_RANGES - 1])
    ranges = [
        (bounds[i][0], bounds[j - 1][1])
        for i, j in zip([0, *splits], [*splits, len(bounds)])
        if bounds
    ]
    return F.expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in ranges)
        or "false"
    )


class KeyBitmapFilter:
    """A broadcast bitmap of a DataFrame's keys, used to filter other DataFrames without shuffling them.

    Like a Bloom filter, it has no false negatives, but hash collisions cause false positives. These are rare below
    tens of millions of keys. Rows with the same key all pass or all fail, and null is treated as a regular key.
    """

    def __init__(self, keys: DataFrame):
        # Hashes depend on data types, so cast the filtered DataFrame's columns to the key types.
        first_key, *other_keys = (
            F.col(field.name).try_cast(field.dataType) for field in keys.schema
        )
        is_integral = isinstance(keys.schema[0].dataType, IntegralType)
        numeric_key = (
            F.coalesce(first_key.cast("bigint"), F.lit(0))
            if is_integral
            else F.xxhash64(first_key)
        )
        # Adjacent ids share a word, so a contiguous id range needs few bitmap rows.
        hashed = F.xxhash64(F.shiftright(numeric_key, 6), *other_keys)
        offset = (
            numeric_key.bitwiseXOR(F.shiftright(hashed, 32)).bitwiseAND(63).cast("int")
        )
        word = F.pmod(hashed, F.lit(SIEVE_WORDS))
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        self._words = F.broadcast(
            keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        self._is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return df.join(self._words, self._is_set, "left_anti")


class KeySet:
    """A set of keys backed by a DataFrame, which is re-read on every use and should therefore be materialized."""

    def __init__(self, keys: DataFrame):
        field = keys.schema[0]
        self._keys = keys.distinct()
        self._bounds = (
            within_id_ranges(keys, field.name)
            if isinstance(field.dataType, IntegralType)
            else F.lit(True)
        )
        self._sieve = KeyBitmapFilter(keys)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` by the keys without shuffling it. The result may include false positives."""
        return self._sieve.passing(df.filter(self._bounds))

    def pick(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key. Null keys never match."""
        return skew_join(self.narrow(df), self._keys, self._keys.columns, "left_semi")
