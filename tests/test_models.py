from datetime import datetime
from statistics import mean

from pyspark.sql.functions import expr

from barledger import Landing
from barledger.models.bad_bars import score_lines
from barledger.models.high_low import estimate_highs_and_lows
from barledger.queries.models import bad_bar_model, high_low_model
from barledger.sources.history import history_lines, read_history_prices
from tests.compare import collect_sorted
from tests.zone import bar, hour


def test_bad_bar_model_meets_holdout_auc_without_label_leakage(spark, sample_folder):
    scored_df = bad_bar_model(spark, sample_folder)
    holdout = collect_sorted(scored_df.filter("fold = 'test'"), "label", "score")
    bad_scores, good_scores = (
        [score for label, score in holdout if label == is_bad]
        for is_bad in (True, False)
    )
    assert min(len(bad_scores), len(good_scores)) >= 20
    assert (
        mean(
            (bad > good) + (bad == good) / 2
            for bad in bad_scores
            for good in good_scores
        )
        >= 0.85
    )

    landing = Landing(spark, sample_folder)
    flipped_labels_df = landing["bar_reviews"].withColumn(
        "is_bad", expr("is_bad = (reviewed_at < TIMESTAMP_NTZ '2024-11-01')")
    )
    rescored_df = score_lines(
        history_lines(landing).repartition(3), flipped_labels_df, datetime(2024, 11, 1)
    )
    assert collect_sorted(rescored_df, "line_no", "score") == collect_sorted(
        scored_df, "line_no", "score"
    )


def test_scores_every_dirty_hourly_line_without_labels(spark, dirty_folder):
    scores = collect_sorted(bad_bar_model(spark, dirty_folder), "line_no", "score")
    hourly_df = Landing(spark, dirty_folder)["history_lines"].filter("timeframe = '1h'")
    assert [(line_no,) for line_no, _ in scores] == collect_sorted(hourly_df, "line_no")
    assert all(0 <= score <= 1 for _, score in scores)


def test_label_comes_from_latest_non_null_review(spark, zone):
    revised, undecided, tied = zone.lines(
        "GOLD", bar(hour(0)), bar(hour(1)), bar(None, None)
    )
    october = datetime(2024, 10, 31)
    november = datetime(2024, 11, 1)
    zone.review(revised, november, True)
    zone.review(revised, october, False)
    zone.review(undecided, october, None)
    zone.review(tied, october, True)
    zone.review(tied, october, False)
    zone.review(tied, november, None)
    assert collect_sorted(
        bad_bar_model(spark, zone.land()), "line_no", "fold", "label"
    ) == [
        (revised, "test", True),
        (undecided, "none", None),
        (tied, "train", False),
    ]


def test_high_low_model_beats_open_close_baseline_without_leakage(spark, sample_folder):
    bars_df = read_history_prices(Landing(spark, sample_folder)).filter(
        "timeframe = '1h'"
    )
    estimates_df = high_low_model(spark, sample_folder)

    def build_error_expr(high: str, low: str) -> str:
        return f"avg(least((abs(high_px - {high}) + abs(low_px - {low})) / close_px, 0.02))"

    holdout_df = estimates_df.filter("fold = 'test'").join(
        bars_df, ["instrument", "bar_time"]
    )
    model_error, baseline_error = holdout_df.selectExpr(
        build_error_expr("high_est", "low_est"),
        build_error_expr("greatest(open_px, close_px)", "least(open_px, close_px)"),
    ).first()
    assert model_error <= 0.9 * baseline_error

    perturbed_df = bars_df.withColumn(
        "high_px", expr("high_px * if(bar_time < TIMESTAMP_NTZ '2024-10-18', 1, 2)")
    )
    reestimated_df = estimate_highs_and_lows(perturbed_df, datetime(2024, 10, 18))
    assert set(collect_sorted(estimates_df)) <= set(collect_sorted(reestimated_df))


def test_high_low_estimates_satisfy_ohlc_constraints_on_dirty_data(spark, dirty_folder):
    bars = (
        read_history_prices(Landing(spark, dirty_folder))
        .filter("timeframe = '1h'")
        .collect()
    )
    estimates = {row[:2]: row for row in high_low_model(spark, dirty_folder).collect()}
    for row in bars:
        body_low, body_high = sorted([row.open_px, row.close_px])
        estimate = estimates.pop((row.instrument, row.bar_time), None)
        if not 0 < body_low <= body_high < float("inf"):
            fold = None
        elif None in (row.high_px, row.low_px):
            fold = "fill"
        else:
            is_valid = 0 < row.low_px <= body_low and body_high <= row.high_px < float(
                "inf"
            )
            fold = (
                "test" if is_valid and row.bar_time >= datetime(2024, 10, 18) else None
            )
        assert (estimate and estimate.fold) == fold
        assert (
            not fold
            or 0
            < estimate.low_est
            <= body_low
            <= body_high
            <= estimate.high_est
            < float("inf")
        )
    assert not estimates
