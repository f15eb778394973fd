"""Score history lines for price errors with a model trained on manual review labels.

Features measure how far a line's prices deviate from each other and from neighbouring bars,
normalised by the neighbours' median range. This lets one random forest cover all instruments.
"""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from barledger.functions.prices import is_finite_positive
from barledger.functions.times import time_literal
from barledger.model import IS_COMPLETE, PRICE_FIELDS
from barledger.operators.keep_last import keep_last
from barledger.operators.ordered import (
    time_ordering,
    neighbour_values_expr,
    with_bounded_window,
)
from barledger.plans.price_checks import OHLC_VALIDATION_RULES
from barledger.sources.normalise import truncate_to_seconds
from barledger.storage.scratch import stage

_WINDOW_RADIUS = 3
# Default (for lines without neighbours) and lower bound of `usual_range`, as log ratios.
_DEFAULT_RANGE = 0.003
_MIN_RANGE = 0.0002
_LABELS_PER_TASK = 100_000
_MIN_TASKS = 4


def _log_scaled_distance(distance: str) -> str:
    return f"log1p(abs({distance}) / usual_range)"


_FEATURES = {
    "impossible": f"({' OR '.join(OHLC_VALIDATION_RULES.values())})",
    "body": _log_scaled_distance("log_close - log_open"),
    "wick": _log_scaled_distance(
        "greatest(log_high - greatest(log_open, log_close), least(log_open, log_close) - log_low)"
    ),
    "off_level": _log_scaled_distance(
        f"greatest({', '.join(f'abs(log_{field} - level)' for field in PRICE_FIELDS)})"
    ),
    # A jump counts only if the line also deviates from the neighbours' median close (`level`);
    # otherwise the neighbour is the outlier.
    "open_jump": _log_scaled_distance(
        "least(abs(log_open - close_before), abs(log_open - level))"
    ),
    "close_jump": _log_scaled_distance(
        "least(abs(log_close - open_after), abs(log_close - level))"
    ),
    "frozen": "(log_close = close_before AND log_high = log_low)",
}


def get_latest_labels(reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Return each line's latest non-null review `label`, with a train/test `fold` by review date."""
    labelled_df = reviews.filter("is_bad IS NOT NULL")
    return keep_last(labelled_df, ["line_no"], ("reviewed_at", "review_id")).selectExpr(
        "line_no",
        f"if(reviewed_at < {time_literal(test_from)}, 'train', 'test') AS fold",
        "is_bad AS label",
    )


def line_features(lines: DataFrame) -> DataFrame:
    """Compute `features` for every hourly line. Missing feature values are filled with zero."""
    log_price_exprs = (
        f"if({is_finite_positive(f'{field}_px')}, ln({field}_px), NULL) AS log_{field}"
        for field in PRICE_FIELDS
    )
    hourly_df = truncate_to_seconds(lines.filter("timeframe = '1h'")).selectExpr(
        "*", *log_price_exprs
    )
    feature_exprs = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in _FEATURES.values()
    )
    return hourly_df.join(
        _neighbour_prices(hourly_df).hint("merge"), ["instrument", "bar_time"], "left"
    ).selectExpr("line_no", f"array({feature_exprs}) AS features")


def score_lines(lines: DataFrame, reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Return each hourly line's `fold`, `label` and `score` in [0, 1]; high scores indicate errors.

    Only reviews before `test_from` are used for training. Unless both classes are present, the
    score falls back to the strongest feature, scaled to the same range.
    """
    examples_df = stage(
        line_features(lines).join(
            get_latest_labels(reviews, test_from), "line_no", "left"
        )
    )
    num_labels, num_bad = (
        examples_df.filter("fold = 'train'")
        .selectExpr("count(*)", "count_if(label)")
        .first()
    )
    if 0 < num_bad < num_labels:
        scored_df = _score_with_random_forest(
            examples_df, max(_MIN_TASKS, num_labels // _LABELS_PER_TASK)
        )
    else:
        scored_df = examples_df.selectExpr(
            "*", "greatest(features[0], tanh(array_max(features) / 4)) AS score"
        )
    return scored_df.selectExpr(
        "line_no", "coalesce(fold, 'none') AS fold", "label", "score"
    )


def _neighbour_prices(hourly_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by instrument and time, and return each bar's neighbouring prices."""
    key_cols = ("instrument", "bar_time")
    valid_df = hourly_lines.filter("instrument IS NOT NULL AND bar_time IS NOT NULL")
    bars_df = keep_last(valid_df, key_cols, (IS_COMPLETE, "line_no")).selectExpr(
        *key_cols, "log_open", "log_close", "abs(log_high - log_low) AS log_range"
    )

    def neighbour_exprs(window: str) -> list[str]:
        def sorted_values_expr(column: str) -> str:
            return f"sort_array(array_compact({neighbour_values_expr(column, _WINDOW_RADIUS, window)}))"

        return [
            f"lag(log_close) OVER ({window}) AS close_before",
            f"lead(log_open) OVER ({window}) AS open_after",
            f"{sorted_values_expr('log_close')} AS closes",
            f"{sorted_values_expr('log_range')} AS ranges",
        ]

    def median_expr(sorted_col: str) -> str:
        return f"get({sorted_col}, int(size({sorted_col}) DIV 2))"

    return with_bounded_window(
        bars_df, time_ordering("instrument"), _WINDOW_RADIUS, neighbour_exprs
    ).selectExpr(
        *key_cols,
        "close_before",
        "open_after",
        f"{median_expr('closes')} AS level",
        f"greatest(coalesce({median_expr('ranges')}, {_DEFAULT_RANGE}), {_MIN_RANGE}) AS usual_range",
    )


def _score_with_random_forest(examples: DataFrame, num_partitions: int) -> DataFrame:
    vectors_df = examples.withColumn("features", array_to_vector("features"))
    # The forest samples rows by position, so fix the partitioning and order for reproducibility.
    train_df = (
        vectors_df.filter("fold = 'train'")
        .repartition(num_partitions, "line_no")
        .sortWithinPartitions("line_no")
        .selectExpr("features", "double(label) AS is_bad")
    )
    classifier = RandomForestClassifier(
        labelCol="is_bad", numTrees=30, maxDepth=4, minInstancesPerNode=3, seed=1
    )
    scored_df = classifier.fit(train_df).transform(vectors_df)
    return scored_df.withColumn("score", vector_to_array("probability")[1])
