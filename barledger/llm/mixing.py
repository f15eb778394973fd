"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Tokens are summed per *cell*, a combination of one category from each dimension, such as source,
language and topic. Cell weights are raked until every dimension matches its target shares (Deming
and Stephan, "On a least squares adjustment of a sampled frequency table", 1940). A cell's fitted
weight divided by its token count is the sampling probability for each of its documents.

Values not listed in the targets are pooled into one category per dimension. The targets therefore
bound the number of cells regardless of the corpus, and documents are never shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    when,
)

from barledger.llm.rows import wrap_rows, unwrap_rows
from barledger.llm.sampling import uniform
from barledger.storage.scratch import stage

# Maps each dimension column to target weights, keyed by value as a string. The key None covers
# null and all unlisted values together; if it is omitted, their share is zero.
type Targets = Mapping[str, Mapping[str | None, float]]

_MAX_SWEEPS = 200
_TOLERANCE = 1e-7
_BISECTIONS = 8


def plan_mix(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    targets: Targets | None = None,
    keep_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, dimensions, `tokens`, sampling `probability` and `sampled` flag.

    Targets default to `tempered_targets`; see `calibrate` for what the probabilities guarantee.
    A row is sampled if the hash of its id (or its `text`, if the id is null) is below its
    probability, so rows with the same cell and id are sampled together. Null dimension values
    belong to the pooled category. Dimensions and tokens are computed once, other columns are
    ignored, and empty input gives empty output.
    """
    draw = _uniform_draw(docs, seed).alias("chance")
    profiles, targets, calibration = _fit_mix(
        docs, dimensions, tokens, targets, keep_share, draw
    )
    flagged = _with_sampled_flag(
        profiles, _cell_id(targets), calibration, col("chance")
    )
    plan = unwrap_rows(flagged, probability=col("probability"), sampled=col("sampled"))
    return plan.drop("chance")


def sample_mix(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    targets: Targets | None = None,
    keep_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the rows `plan_mix` samples, with all their columns. Dimensions are computed twice."""
    _, targets, calibration = _fit_mix(docs, dimensions, tokens, targets, keep_share)
    flagged = _with_sampled_flag(
        docs, _cell_id(targets, dimensions), calibration, _uniform_draw(docs, seed)
    )
    return unwrap_rows(flagged.filter("sampled"))


def tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str],
    tokens: str = "tokens",
    exponent: float = 0.5,
    min_share: float = 0.005,
) -> Targets:
    """Build targets that flatten each dimension by raising its token shares to `exponent`.

    Nulls and values below `min_share` are pooled, so at most `1 / min_share` values are listed. The
    pool keeps its original share, since upweighting a few rare rows would shrink the whole sample.
    """
    values = array(*(col(name).cast("string") for name in dimensions))
    token_counts = stage(
        docs.select(
            _token_weight(tokens), posexplode(values).alias("dimension", "value")
        )
        .groupBy("dimension", "value")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    total = token_counts.filter("dimension = 0").select(F.sum("weight")).first()[0] or 1
    category = when(col("weight") >= min_share * total, col("value"))
    shares = {name: {} for name in dimensions}
    for dimension, value, weight in (
        token_counts.groupBy("dimension", category).sum("weight").collect()
    ):
        shares[dimensions[dimension]][value] = weight / total

    def temper_shares(observed: dict[str | None, float]) -> dict[str | None, float]:
        pooled_share = observed.get(None, 0.0)
        weights = {
            value: share**exponent
            for value, share in observed.items()
            if value is not None
        }
        scale = (1 - pooled_share) / (sum(weights.values()) or 1)
        return {None: pooled_share} | {
            value: scale * weight for value, weight in weights.items()
        }

    return {name: temper_shares(observed) for name, observed in shares.items()}


def calibrate(
    docs: DataFrame, targets: Targets, tokens: str = "tokens", keep_share: float = 0.5
) -> DataFrame:
    """Compute the sampling `probability` of each observed `cell` to meet the target shares.

    The sample aims for `keep_share` of the tokens. Sampling is without replacement, so the sample
    shrinks if a category would be exhausted. Targets for absent values are ignored. If the observed
    cells allow no exact fit, the last dimension is matched and raking approximates the others.
    Null and negative token counts are treated as zero, and a corpus without tokens is kept in full.
    """
    token_counts = (
        docs.select(_cell_id(targets), _token_weight(tokens))
        .groupBy("cell")
        .sum("weight")
        .collect()
    )
    cells, weights = np.array(sorted(token_counts), np.int64).reshape(-1, 2).T
    categories = [
        _categories(dimension_targets) for dimension_targets in targets.values()
    ]
    target_weights = [
        np.array([dimension_targets.get(value, 0.0) for value in values], float)
        for dimension_targets, values in zip(targets.values(), categories, strict=True)
    ]
    cell_categories = np.unravel_index(cells, [len(values) for values in categories])
    probabilities = rake(
        weights.astype(float),
        cell_categories,
        target_weights,
        keep_share * weights.sum(),
    )
    calibration = pa.table({"cell": cells, "probability": probabilities})
    return docs.sparkSession.createDataFrame(calibration)


def rake(
    weights: np.ndarray,
    cell_categories: Sequence[np.ndarray],
    target_weights: Sequence[np.ndarray],
    budget: float,
) -> np.ndarray:
    """Return cell probabilities for the largest sample within `budget` that meets the targets.

    Per dimension, `cell_categories` holds each cell's category index and `target_weights` holds
    each category's weight.
    """

    def compute_marginal(rates: np.ndarray, dimension: int) -> np.ndarray:
        return np.bincount(
            cell_categories[dimension], weights * rates, len(target_weights[dimension])
        )

    def fit(
        target_marginals: list[np.ndarray], max_rate: float
    ) -> tuple[np.ndarray, bool]:
        rates = np.ones(len(weights))
        for _ in range(_MAX_SWEEPS):
            max_error = 0.0
            for dimension, target in enumerate(target_marginals):
                marginal = compute_marginal(np.minimum(rates, max_rate), dimension)
                factors = np.divide(
                    target,
                    marginal,
                    out=np.sign(target_weights[dimension]),
                    where=marginal > 0,
                )
                rates = np.minimum(rates * factors[cell_categories[dimension]], 1e30)
                max_error = max(
                    max_error, np.abs(target - marginal).max() / target.sum()
                )
            if max_error < _TOLERANCE:
                break
        return np.minimum(rates, max_rate), max_error < _TOLERANCE

    is_eligible = np.all(
        [
            target_weights[dim][indices] > 0
            for dim, indices in enumerate(cell_categories)
        ],
        axis=0,
    )
    if not (budget * weights * is_eligible).any():
        return np.full(len(weights), float(not weights.any()))
    active_targets = [
        shares * (compute_marginal(is_eligible, dim) > 0)
        for dim, shares in enumerate(target_weights)
    ]
    uncapped_rates, _ = fit(
        [shares / shares.sum() for shares in active_targets], np.inf
    )
    feasible_shares = [
        compute_marginal(uncapped_rates, dimension)
        for dimension in range(len(target_weights))
    ]

    # Scaling the uncapped fit gives a lower bound on the sample size. Bisect for a larger size that
    # still meets the shares, with saturated cells capped at probability 1 and others compensating.
    low = min(budget, 1 / uncapped_rates[weights > 0].max())
    high = budget
    best_rates, size = np.minimum(uncapped_rates * low, 1.0), budget
    for _ in range(_BISECTIONS):
        if low == high:
            break
        rates, converged = fit([shares * size for shares in feasible_shares], 1.0)
        best_rates, low, high = (
            (rates, size, high) if converged else (best_rates, low, size)
        )
        size = (low + high) / 2
    return best_rates


def _fit_mix(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    targets: Targets | None,
    keep_share: float,
    *extra_columns: Column,
) -> tuple[DataFrame, Targets, DataFrame]:
    dimension_columns = [column.alias(name) for name, column in dimensions.items()]
    profiles = stage(
        docs.select(
            "doc_id", *dimension_columns, tokens.alias("tokens"), *extra_columns
        )
    )
    targets = targets or tempered_targets(profiles, list(dimensions))
    return profiles, targets, calibrate(profiles, targets, keep_share=keep_share)


def _uniform_draw(docs: DataFrame, seed: int) -> Column:
    fallback_keys = (
        [when(col("doc_id").isNull(), col("text"))] if "text" in docs.columns else []
    )
    return uniform(lit("mix"), lit(seed), "doc_id", *fallback_keys)


def _with_sampled_flag(
    docs: DataFrame, cell: Column, calibration: DataFrame, draw: Column
) -> DataFrame:
    return (
        wrap_rows(docs, cell=cell, chance=draw)
        .join(broadcast(calibration), "cell", "left")
        .withColumn("probability", coalesce("probability", lit(0.0)))
        .withColumn("sampled", col("chance") < col("probability"))
    )


def _categories(dimension_targets: Mapping[str | None, float]) -> list[str | None]:
    return [None, *sorted(value for value in dimension_targets if value is not None)]


def _cell_id(
    targets: Targets, dimensions: Mapping[str, Column] | None = None
) -> Column:
    """Encode a row's category indices as a mixed-radix integer with one digit per dimension."""
    cell = lit(0).cast("long")
    for name, dimension_targets in targets.items():
        _, *listed_values = _categories(dimension_targets)
        value = (dimensions[name] if dimensions else col(name)).cast("string")
        category_index = array_position(lit(listed_values).cast("array<string>"), value)
        cell = cell * (len(listed_values) + 1) + coalesce(category_index, lit(0))
    return cell.alias("cell")


def _token_weight(tokens: str) -> Column:
    return greatest(col(tokens).cast("long"), lit(0)).alias("weight")
