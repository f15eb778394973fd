"""Parse the frame vendor's single-ticker and multi-ticker responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barledger.model import PRICE_FIELDS
from barledger.sources.normalise import normalise_bars


def frame_bars(frames: DataFrame) -> DataFrame:
    """Convert single-ticker frame rows to the columns that `payload_bars` returns.

    Frame prices are already doubles, so `price_broken` is always false and only NaN needs
    its raw text preserved.
    """
    return normalise_bars(
        frames.selectExpr(
            "* EXCEPT (row_no)",
            "row_no AS bar_pos",
            "'framefeed' AS vendor",
            *(
                f"if(isnan({field}_px), 'NaN', NULL) AS {field}_text"
                for field in PRICE_FIELDS
            ),
            "false AS price_broken",
            "CAST(NULL AS STRING) AS payload_fault",
        )
    )


def flatten_wide_frames(wide_frames: DataFrame) -> DataFrame:
    """Flatten multi-ticker frames to one row per frame row and ticker with a price cell.

    Either header level may hold the field name, capitalised or lowercase; the other holds the
    ticker. For duplicate cells, the last is kept. The same aggregation also deduplicates rows.
    """
    cells = wide_frames.selectExpr(
        "*", "posexplode(cells) AS (place, cell)"
    ).selectExpr(
        "*",
        f"{_price_field_expr('cell.level0')} AS leading_field",
        f"coalesce(leading_field, {_price_field_expr('cell.level1')}) AS field",
        "if(leading_field IS NULL, cell.level0, cell.level1) AS ticker",
    )
    price_aggs = [
        expr(f"max_by(cell.amount, if(field = '{field}', place, NULL)) AS {field}_px")
        for field in PRICE_FIELDS
    ]
    return normalise_bars(
        cells.filter("field IS NOT NULL AND ticker IS NOT NULL")
        .groupBy("fetch_id", "row_no", "ticker", "run_id", "time_text")
        .agg(*price_aggs)
    )


def _price_field_expr(header_col: str) -> str:
    cases = (
        f"WHEN {header_col} IN ('{field.capitalize()}', '{field}') THEN '{field}'"
        for field in PRICE_FIELDS
    )
    return f"CASE {' '.join(cases)} END"
