"""Mix sources according to target weights, with exact word budgets.

Each source is ordered by a seeded hash and repeated for as many epochs as its budget requires. The
last epoch is truncated where the running word count reaches the budget. This cutoff is computed
from document keys and sizes alone; full rows are then compared with it, so texts are not sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from lodgemart.llm.rows import pack_rows, unpack_rows
from lodgemart.llm.text import first_words, words
from lodgemart.operators.joins import equi_join, lookup_join
from lodgemart.operators.ordering import running_total
from lodgemart.settings import ROWS_PER_TASK, get_setting, get_task_count
from lodgemart.sources.scratch import Measured, materialize, materialize_with_size


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    cycle_index = (col("preceding") % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), cycle_index).alias("weight")
    return running_total(sources, [], ["unnamed", "source"]).select("source", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add the ``size`` (word count), ``source_size``, ``target`` and ``taken`` columns.

    A budget of ``scale`` times the corpus word count is allocated to sources by ``weight``. Each
    source's ``target`` is capped at ``max_epochs`` times its size, and the excess is redistributed.
    ``taken`` is the number of words the row contributes across all epochs. Per source, it sums to
    the target rounded to a whole word. The plan is deterministic for a given seed.

    A null source forms its own group, and a null text has size 0. Sources without a positive
    weight contribute nothing, and multiple weights for a source are summed. Duplicate rows count
    as separate documents. Other columns are preserved unless an output column has the same name.
    """
    if scale < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "scale must not be negative, and max_epochs must be positive and finite."
        )
    size = col("size")
    packed = pack_rows(
        docs,
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        F.size(words("text")).cast("bigint").alias("size"),
    )
    keys = materialize_with_size(packed.drop("row"))
    targets = _compute_source_targets(
        keys.frame.drop("key"), weights, scale, max_epochs
    )
    cutoffs = materialize_with_size(
        equi_join(targets, _find_epoch_cutoffs(keys, targets), ["source"], "left")
    )

    with_cutoffs = _break_cutoff_ties(
        lookup_join(packed, cutoffs, ["source"]), cutoffs.frame
    )
    words_at_cutoff = greatest(least(col("at_cut") - col("preceding"), size), lit(0))
    last_epoch_words = (
        when(col("key") < col("cut"), size)
        .when(col("key") == col("cut"), words_at_cutoff)
        .otherwise(0)
    )
    return unpack_rows(
        with_cutoffs,
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=col("epochs") * size + last_epoch_words,
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` into one row per document and zero-based ``epoch``.

    ``n_words`` is the word count of that copy. The document that exhausts a source's budget is
    truncated to that many words. Documents that contribute no words are dropped.
    """
    size = col("row.size")
    taken = col("row.taken")
    epochs = sequence(lit(0), ceil(col("taken") / col("size")).cast("int") - 1)
    exploded = pack_rows(plan, explode(when(col("taken") > 0, epochs)).alias("epoch"))
    n_words = least(taken - col("epoch") * size, size)
    text = when(n_words < size, first_words("row.text", n_words)).otherwise(
        col("row.text")
    )
    mix = unpack_rows(exploded, text=text, epoch=col("epoch"), n_words=n_words)
    return mix.drop("size", "source_size", "target", "taken")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return each source's ``target``, split into full ``epochs`` and a ``remainder`` in words."""
    weight = col("weight")
    source_size = col("source_size")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    sources = materialize(
        sizes.unionByName(
            valid_weights.select("source", weight.cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            zeroifnull(F.sum(weight)).alias("weight"),
        )
        .filter(source_size.isNotNull())
    )
    cap = source_size * float(max_epochs)
    target = least(cap, weight * _words_per_weight(sources, cap, scale))
    rounded = F.round("target").cast("bigint")
    divisor = greatest(source_size, lit(1))
    return sources.select("source", source_size, target.alias("target")).withColumns(
        {
            "epochs": call_function("div", rounded, divisor),
            "remainder": rounded % divisor,
        }
    )


def _words_per_weight(sources: DataFrame, cap: Column, scale: float) -> float:
    """Return the word budget per unit of weight, redistributing the excess from capped sources.

    Each iteration is a single aggregation, so this scales to many sources. It is Newton's method
    on a concave piecewise linear function, which converges exactly in a few iterations.
    """
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= rate * col("weight")
        n_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return rate
        rate = max(rate, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _find_epoch_cutoffs(keys: Measured, targets: DataFrame) -> DataFrame:
    """Return each source's last-epoch cutoff key (``cut``) and the budget left there (``at_cut``).

    Keys are uniformly distributed, so their leading bits split each source into equal-sized ranges
    without sampling. Prefix sums over the range totals locate the range containing the cutoff, and
    prefix sums over that range's sorted keys locate the document.
    """
    spark = keys.frame.sparkSession
    n_ranges = max(
        4 * get_task_count(spark), keys.rows // get_setting(spark, ROWS_PER_TASK)
    )
    bucketed = keys.frame.withColumn(
        "range", shiftright("key", 64 - n_ranges.bit_length())
    )
    size = col("size")
    remainder = col("remainder")
    start = col("start")

    def sum_preceding_words(order_by: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order_by)) - size

    contains_cutoff = (start <= remainder) & (remainder < start + size)
    totals = bucketed.groupBy("source", "range").agg(F.sum(size).alias("size"))
    offsets = equi_join(
        totals.withColumn("start", sum_preceding_words("range")), targets, ["source"]
    )
    cutoff_ranges = offsets.filter(contains_cutoff).select(
        "source", "range", "start", "remainder"
    )
    return (
        lookup_join(bucketed, cutoff_ranges, ["source", "range"])
        .groupBy("source", "start", "remainder", "key")
        .agg(F.sum(size).alias("size"), (count("*") > 1).alias("tied"))
        .withColumn("start", start + sum_preceding_words("key"))
        .filter(contains_cutoff)
        .select(
            "source",
            col("key").alias("cut"),
            (remainder - start).alias("at_cut"),
            "tied",
        )
    )


def _break_cutoff_ties(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``preceding``: the word count of earlier duplicates tied at the cutoff key, else 0."""
    with_zero_offset = df.withColumn("preceding", lit(0))
    if cutoffs.filter("tied").isEmpty():
        return with_zero_offset
    is_tied = coalesce(col("tied") & (col("key") == col("cut")), lit(False))
    duplicates = df.filter(is_tied).withColumns(
        {"content": xxhash64(to_json("row")), "copy": monotonically_increasing_id()}
    )
    ordered = running_total(duplicates, ["source"], ["content", "copy"], col("size"))
    return with_zero_offset.filter(~is_tied).unionByName(
        ordered.drop("content", "copy", "total")
    )
