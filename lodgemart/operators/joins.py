"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
Joining rows to their own aggregates, the usual case here, does not qualify, so skew is handled
explicitly. All joins in this module are null-safe: a null key matches a null key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StructType

from lodgemart.schemas import quoted
from lodgemart.settings import BROADCAST_BYTES, FILTER_BYTES, ROWS_PER_TASK, get_setting
from lodgemart.sources.scratch import (
    Measured,
    materialize,
    materialize_with_size,
    stage_to_parquet,
)

SALT_COLUMN = "_salt"

# Each row of the Bloom filter table holds a 64-bit word and its index.
_FILTER_ROW_BYTES = 16
# At this load, the Bloom filter's false positive rate is about one third.
_MAX_KEYS_PER_WORD = 24


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality and keep the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` that has few rows per key.

    The lookup is materialised and sized first, if it has not been already. A small lookup is
    broadcast, which avoids shuffling ``rows``; otherwise the skewed keys are salted. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``. If ``keys`` is empty, the lookup must be a single
    row, whose columns are added to every row.

    If ``rows`` is a stream, skewed keys are detected from the stored rows in ``history``.
    """
    if not keys:
        with_lookup = rows.withColumn("_lookup", lookup.select(struct("*")).scalar())
        return with_lookup.select(*map(quoted, rows.columns), "_lookup.*")
    checkpoint = (
        lookup if isinstance(lookup, Measured) else materialize_with_size(lookup)
    )
    if fits_broadcast(checkpoint):
        return equi_join(rows, broadcast(checkpoint.frame), keys, how)
    return salted_join(rows, checkpoint.frame, keys, how, history)


def selective_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``lookup`` when only a small fraction is expected to match.

    If the keys are too large to broadcast but fit in a Bloom filter, only the rows that pass the
    filter are shuffled for the exact join.
    """
    checkpoint = materialize_with_size(lookup.select(*keys))
    if should_bloom_prefilter(checkpoint):
        rows = stage_to_parquet(
            bloom_prefilter(rows, checkpoint, keys), "screened-rows"
        )
    return lookup_join(rows, checkpoint, keys, "semi")


def bloom_prefilter(
    rows: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep ``rows`` whose key is in ``lookup``, plus some false positives, without shuffling them.

    Each key sets three bits in one word of a broadcast table (a blocked Bloom filter; Putze,
    Sanders and Singler, 2007). The table is capped at ``FILTER_BYTES``, and the false positive
    rate rises with the number of keys per word. ``how="anti"`` returns the rejected rows instead.
    """
    word_count = max(1, min(lookup.rows // 2, _filter_word_count(lookup)))
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*[col(key).try_cast(dtypes[key]) for key in keys])
    word_index = pmod(shiftright(key_hash, 18), lit(word_count))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), shifted_hash.bitwiseAND(63).cast("int")
        )
        for shifted_hash in (
            key_hash,
            shiftright(key_hash, 6),
            shiftright(key_hash, 12),
        )
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.frame.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(mask) == col("_bits")
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def should_bloom_prefilter(table: Measured) -> bool:
    """Return whether a table is too large to broadcast but fits in a selective Bloom filter."""
    return not fits_broadcast(
        table
    ) and table.rows <= _MAX_KEYS_PER_WORD * _filter_word_count(table)


def fits_broadcast(table: Measured) -> bool:
    """Return whether a table is small enough to broadcast."""
    return table.size_bytes <= get_setting(table.frame.sparkSession, BROADCAST_BYTES)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but always salt skewed keys and let Spark choose the strategy."""
    rows, lookup, keys = _salt_join_inputs(rows, lookup, keys, history)
    return equi_join(rows, lookup, keys, how).drop(SALT_COLUMN)


def shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, but force a sort-merge join regardless of Spark's size estimates.

    Use this for lookups that grow with the input. Broadcast tables are first collected on the
    driver, and an iterative job would collect them there repeatedly.
    """
    rows, lookup, keys = _salt_join_inputs(rows, lookup, keys)
    # A hint only applies to the nearest join, so it must come after the join that adds the salt.
    return equi_join(rows, lookup.hint("merge"), keys, how).drop(SALT_COLUMN)


class HeavyKeys:
    """Skewed keys with more than ``rows_per_bucket`` rows, and the salt bucket count of each.

    ``split`` and ``copy`` add ``SALT_COLUMN`` to the two sides of a join as an extra join key.
    The ``broadcast_keys`` most frequent keys are broadcast as (key hash, bucket count) pairs. Any
    others are looked up with a shuffle join, which none of them is frequent enough to skew.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_bucket: int,
        broadcast_keys: int = 10_000,
    ):
        dtypes = dict(rows.dtypes)
        self._fingerprint = xxhash64(*[col(key).cast(dtypes[key]) for key in keys])
        self._parts = coalesce("_parts", lit(1))
        self._all, self.count, _ = materialize_with_size(
            rows.groupBy(self._fingerprint.alias("_key"))
            .agg(ceil(count("*") / rows_per_bucket).alias("_parts"))
            .filter(col("_parts") > 1)
        )
        self._heaviest = self._all
        if self.count > broadcast_keys:
            ranked = self._all.orderBy(desc("_parts"), "_key")
            self._heaviest = materialize(ranked.limit(broadcast_keys))

    def split(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Salt each row with ``salt_source`` modulo its key's bucket count."""
        return self._salted(rows, pmod(salt_source, self._parts))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate rows with skewed keys once per salt bucket; other rows appear once."""
        return self._salted(lookup, explode(sequence(lit(0), self._parts - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.count:
            return df.withColumn(SALT_COLUMN, lit(0))
        joined = self._with_parts(df, broadcast(self._heaviest))
        if self._heaviest is not self._all:
            unmatched = joined.filter(isnull("_parts")).drop("_parts")
            joined = joined.filter(isnotnull("_parts")).union(
                self._with_parts(unmatched, self._all)
            )
        return joined.withColumn(SALT_COLUMN, salt).drop("_parts")

    def _with_parts(self, df: DataFrame, bucket_counts: DataFrame) -> DataFrame:
        return df.join(bucket_counts, self._fingerprint == col("_key"), "left").drop(
            "_key"
        )


def _salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    history: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return both join inputs and the join keys, adding ``SALT_COLUMN`` if any key is skewed."""
    rows_per_task = get_setting(rows.sparkSession, ROWS_PER_TASK)
    skewed_keys = HeavyKeys(rows if history is None else history, keys, rows_per_task)
    if not skewed_keys.count:
        return rows, lookup, keys
    # Column values spread the rows within a partition, and the partition id spreads identical rows
    # from different partitions. Unlike row position, both are stable across task retries.
    hash_columns = [
        quoted(field.name)
        for field in rows.schema
        if _is_scalar_or_scalar_struct(field.dataType)
    ]
    salted_rows = skewed_keys.split(rows, xxhash64(spark_partition_id(), *hash_columns))
    return salted_rows, skewed_keys.copy(lookup), [*keys, SALT_COLUMN]


def _filter_word_count(table: Measured) -> int:
    return get_setting(table.frame.sparkSession, FILTER_BYTES) // _FILTER_ROW_BYTES


def _is_scalar_or_scalar_struct(dtype: DataType) -> bool:
    """Return whether a type is atomic or a (possibly nested) struct of atomic types."""
    if isinstance(dtype, StructType):
        return all(_is_scalar_or_scalar_struct(field.dataType) for field in dtype)
    return isinstance(dtype, AtomicType)
