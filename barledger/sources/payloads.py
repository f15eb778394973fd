"""Parse the JSON vendor's raw response bodies into typed bars.

A body yields bars only if it is exactly one valid JSON object whose `values` is an array. Bodies
with the expected structure are parsed with a typed schema. The rest fall back to `VARIANT`, which
is about three times slower but preserves the type of every value.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession

from barledger.functions.prices import parse_price
from barledger.functions.sql import pushdown_barrier
from barledger.model import PRICE_FIELDS, PRICES
from barledger.sources.normalise import normalise_bars

_RAW_BARS_SCHEMA = """
    ARRAY<STRUCT<datetime: STRING, open: STRING, high: STRING, low: STRING, close: STRING>>
"""

# Spark's JSON parsers ignore anything after the first value. To detect trailing content, wrap the
# body in an array and check that a sentinel marker is the second element. The names are random so
# that a body cannot close the array early and inject its own marker or array.
_LIST, _MARKER = (f"{prefix}_{secrets.token_hex(8)}" for prefix in ("list", "end"))
_ARRAY_WRAPPED_BODY = f"""concat('[', body, ', {{"{_MARKER}": true}}]')"""

_TYPED_PARSE_EXPR = f"""
    from_json(
        concat('{{"{_LIST}": ', {_ARRAY_WRAPPED_BODY}, '}}'),
        '{_LIST} ARRAY<STRUCT<values: {_RAW_BARS_SCHEMA}, {_MARKER}: BOOLEAN>>, misfit STRING',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'misfit'))
"""
_TYPED_VALUES = f"get(typed.{_LIST}, 0).values"
# The typed parser returns a quoted infinity for a number that overflows a double.
_HAS_OVERFLOW = " OR ".join(
    f"""arrays_overlap({_TYPED_VALUES}.{field}, array('"Infinity"', '"-Infinity"'))"""
    for field in PRICE_FIELDS
)
_CAN_USE_TYPED_PARSE = f"""
    typed.misfit IS NULL
    AND array_size(typed.{_LIST}) = 2 AND get(typed.{_LIST}, 1).{_MARKER}
    AND array_size({_TYPED_VALUES}) > 0 AND ({_HAS_OVERFLOW}) IS NOT TRUE
"""


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. For variants this is a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_document(payloads: DataFrame, wanted: str = "true") -> DataFrame:
    """Add the body as a `document` variant where `wanted` holds and it is one valid JSON object."""
    allow_duplicate_json_keys(payloads.sparkSession)
    parse_expr = f"CASE WHEN {wanted} THEN try_parse_json({_ARRAY_WRAPPED_BODY}) END"
    return payloads.selectExpr(
        "*", f"{pushdown_barrier(parse_expr)} AS listed"
    ).selectExpr(
        "* EXCEPT (listed)",
        rf"""
        CASE WHEN try_variant_get(listed, '$[1].{_MARKER}', 'BOOLEAN')
              AND variant_get(listed, '$[2]') IS NULL AND body RLIKE r'\A\s*\{{'
             THEN variant_get(listed, '$[0]') END AS document
        """,
    )


def parse_envelopes(payloads: DataFrame) -> DataFrame:
    """Add `bar_texts`, plus `payload_fault` and `document` for payloads with no bars."""
    parsed = payloads.selectExpr(
        "*", f"{pushdown_barrier(_TYPED_PARSE_EXPR)} AS typed"
    ).selectExpr(
        "* EXCEPT (typed)",
        f"CASE WHEN {_CAN_USE_TYPED_PARSE} THEN {_TYPED_VALUES} END AS usual",
    )
    return with_document(parsed, wanted="usual IS NULL").selectExpr(
        "* EXCEPT (usual)",
        f"coalesce(usual, try_variant_get(document, '$.values', '{_RAW_BARS_SCHEMA}')) AS bar_texts",
        """
        CASE WHEN array_size(bar_texts) > 0 THEN NULL
             WHEN body IS NULL OR body = '' THEN 'no_body'
             WHEN document IS NULL THEN 'not_json'
             WHEN bar_texts IS NULL THEN 'no_values'
             ELSE 'empty_values' END AS payload_fault
        """,
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return deduplicated payloads that yield no bars, with the reason, vendor error and body."""

    def typed_field_expr(field: str, json_type: str) -> str:
        value = f"variant_get(document, '$.{field}')"
        type_matches = f"schema_of_variant({value}) = '{json_type}'"
        return f"CASE WHEN {type_matches} THEN try_cast({value} AS {json_type}) END"

    return (
        parse_envelopes(payloads)
        .filter("payload_fault IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "run_id",
            "ticker",
            "payload_fault AS reason",
            f"{typed_field_expr('code', 'BIGINT')} AS error_code",
            f"{typed_field_expr('message', 'STRING')} AS error_message",
            "landed_at",
            "body",
        )
        .dropDuplicates(["fetch_id"])
    )


def payload_bars(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each payload's `values` array into one row per bar, keeping the payload metadata.

    A price that does not parse as a number, `inf` or `nan` becomes null and sets `price_broken`.
    With `keep_empty`, a payload with no bars yields one row with a null `bar_pos` and its
    `payload_fault`.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    any_price_null = " OR ".join(f"{price} IS NULL" for price in PRICES)
    return normalise_bars(
        parse_envelopes(payloads)
        .selectExpr(
            "* EXCEPT (body, document, bar_texts)",
            f"{explode_fn}(bar_texts) AS (bar_pos, bar)",
        )
        .selectExpr(
            "* EXCEPT (bar)",
            "'jsonfeed' AS vendor",
            "'1h' AS timeframe",
            "bar.datetime AS time_text",
            *(f"bar.{field} AS {field}_text" for field in PRICE_FIELDS),
            *(f"{parse_price(f'bar.{field}')} AS {field}_px" for field in PRICE_FIELDS),
            f"bar_pos IS NOT NULL AND ({any_price_null}) AS price_broken",
        )
    )
