"""A least-squares model of log price with neighbourhood, room type and host status effects.

Neighbourhood cardinality is unbounded, so those fixed effects get no coefficients. They are
absorbed by demeaning within each neighbourhood (the Frisch-Waugh-Lovell theorem), which leaves a
small system with one equation per room type and one for superhosts. Room type is free text,
so the model falls back to conjugate gradients when its cardinality is high.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    sqrt,
    struct,
)

from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordering import number_rows
from lodgemart.sources.scratch import (
    materialize,
    materialize_with_size,
    stage_to_parquet,
)

# The direct system is solved in driver memory and grows quadratically with the room type count.
MAX_DIRECT_SOLVE_ROOM_TYPES = 200

FACTORS = ("neighbourhood", "room_type", "is_superhost")

# Term indices in the linear system. Room types start at index 2.
_RESPONSE, _SUPERHOST = 0, 1
_RANK_TOLERANCE = 1e-10

# Iteration stops once every category's mean log-price residual is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-11


def fit_segment_prices(
    listings: DataFrame, direct_up_to: int = MAX_DIRECT_SOLVE_ROOM_TYPES
) -> DataFrame:
    """Return each segment's observed and fitted price, both as geometric means.

    A segment combines a neighbourhood, room type and host status; null is a valid category.
    Listings without a positive price are excluded. Both solvers produce the same fit.
    """
    segments = materialize(
        listings.filter(col("price_clean") > 0)
        .groupBy(
            col("neighbourhood_cleansed").alias("neighbourhood"),
            "room_type",
            col("host_is_superhost").eqNullSafe("t").alias("is_superhost"),
        )
        .agg(count("*").alias("n"), avg(log("price_clean")).alias("log_price"))
    )
    room_types = number_rows(
        segments.select("room_type").distinct(), "room", ["room_type"]
    )
    num_room_types = room_types.count()
    if num_room_types <= direct_up_to:
        fitted = _fit_directly(segments, room_types, num_room_types)
    else:
        fitted = _fit_by_conjugate_gradients(segments)
    prices = exp("log_price").alias("observed_price"), exp("fitted").alias(
        "fitted_price"
    )
    return fitted.select(*FACTORS, "n", *prices)


def _fit_directly(
    segments: DataFrame, room_types: DataFrame, num_room_types: int
) -> DataFrame:
    terms = room_types.select(
        "room_type", (col("room") + _SUPERHOST).cast("int").alias("room")
    )
    segments = lookup_join(segments, terms, ["room_type"])
    effects = lit(_solve_least_squares(segments, num_room_types + 2).tolist())
    effect = effects[col("room")] + effects[_SUPERHOST] * col("is_superhost").cast(
        "double"
    )
    # A neighbourhood has at most two segments per room type, so this window is small.
    window = Window.partitionBy("neighbourhood")
    residual_sum = F.sum(col("n") * (col("log_price") - effect)).over(window)
    return segments.withColumn(
        "fitted", effect + residual_sum / F.sum("n").over(window)
    )


def _fit_by_conjugate_gradients(segments: DataFrame) -> DataFrame:
    """Compute ``fitted`` by preconditioned conjugate gradients until all category means converge.

    Coefficients are never materialized. ``pull`` holds a segment's preconditioned residual: the sum
    of its three categories' mean residuals. Each iteration collects only a few aggregates.
    """
    n, precond_residual, squared_error, direction = map(
        col, ("n", "pull", "misfit", "direction")
    )
    residual = col("log_price") - col("fitted")
    categories = [array(lit(name), col(name).cast("string")) for name in FACTORS]
    state = segments.withColumns({"fitted": lit(0.0), "direction": lit(0.0)})
    prev_rho = 0
    while True:
        mean_residuals = materialize_with_size(
            state.withColumn("category", explode(array(*categories)))
            .groupBy("category")
            .agg((F.sum(n * residual) / F.sum(n)).alias("mean"))
        )
        state = state.withColumns({"pull": lit(0.0), "misfit": lit(0.0)})
        for category in categories:
            state = lookup_join(
                state.withColumn("category", category), mean_residuals, ["category"]
            )
            updates = {
                "pull": precond_residual + col("mean"),
                "misfit": squared_error + col("mean") ** 2,
            }
            state = state.withColumns(updates).drop("category", "mean")
        state = stage_to_parquet(state, "price-model")
        products = (
            squared_error,
            precond_residual * precond_residual,
            precond_residual * direction,
            direction * direction,
        )
        totals = state.select(
            sqrt(F.max(squared_error)), *(F.sum(n * product) for product in products)
        )
        max_error, rho, precond_norm_sq, cross_term, direction_norm_sq = totals.first()
        if max_error < _CONVERGENCE_TOLERANCE:
            return state
        beta = rho / prev_rho if prev_rho else 0.0
        prev_rho = rho
        step_size = rho / (
            precond_norm_sq + 2 * beta * cross_term + beta**2 * direction_norm_sq
        )
        state = state.withColumn("direction", precond_residual + beta * direction)
        state = state.withColumn("fitted", col("fitted") + step_size * direction)


def _solve_least_squares(segments: DataFrame, num_terms: int) -> np.ndarray:
    """Return a least-squares coefficient for each term; all solutions give the same fit."""
    totals = array(
        _weighted_term_total(lit(_RESPONSE), col("log_price")),
        _weighted_term_total(lit(_SUPERHOST), col("is_superhost")),
        _weighted_term_total(col("room"), lit(1)),
    )
    by_segment = segments.select("neighbourhood", "n", totals.alias("totals"))
    by_neighbourhood = (
        by_segment.select("neighbourhood", "n", inline("totals"))
        .groupBy("neighbourhood", "term")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .groupBy("neighbourhood")
        .agg(
            F.max("n").alias("n"), collect_list(struct("term", "total")).alias("totals")
        )
    )
    total_gram = _product_matrix(by_segment, num_terms)
    within_gram = total_gram - _product_matrix(by_neighbourhood, num_terms)

    # Scale by each term's total weight so rare categories are not mistaken for collinear terms.
    scale = np.sqrt(np.maximum(total_gram.diagonal()[_SUPERHOST:], 1.0))
    scaled_gram = within_gram[_SUPERHOST:, _SUPERHOST:] / np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(scaled_gram)
    nonzero = eigenvalues > _RANK_TOLERANCE
    projected = eigenvectors[:, nonzero].T @ (
        within_gram[_SUPERHOST:, _RESPONSE] / scale
    )
    return np.concatenate(
        [[0.0], eigenvectors[:, nonzero] @ (projected / eigenvalues[nonzero]) / scale]
    )


def _weighted_term_total(term: Column, value: Column) -> Column:
    return struct(term.alias("term"), (col("n") * value.cast("double")).alias("total"))


def _product_matrix(group_totals: DataFrame, num_terms: int) -> np.ndarray:
    """Build a Gram matrix from sparse ``totals``, summing ``n * mean_i * mean_j`` over groups."""
    entries = (
        group_totals.select("n", "totals", explode("totals").alias("row"))
        .select("n", "row", explode("totals").alias("column"))
        .groupBy("row.term", "column.term")
        .agg(F.sum(col("row.total") * col("column.total") / col("n")))
    )
    matrix = np.zeros((num_terms, num_terms))
    for row, column, total in entries.collect():
        matrix[row, column] = total
    return matrix
