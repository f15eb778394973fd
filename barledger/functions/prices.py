"""SQL expressions for parsing, validating and comparing prices."""

# Fast path: nearly all prices match this cheaper pattern. The cast rejects extra decimal points.
_PLAIN_DECIMAL_PATTERN = r"\A[0-9.]++\z"
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *\z"
)
_NAN_PATTERN = r"\A *[+-]?(?i:nan) *\z"


def parse_price(text: str) -> str:
    """Parse a decimal, `inf` or `nan` as a double; return null for any other string.

    A plain cast is too lenient: it accepts `1.5d` and `0x1p3` as numbers.
    """
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR {text} RLIKE r'{_NUMBER_PATTERN}'
                 THEN try_cast({text} AS DOUBLE)
             WHEN {text} RLIKE r'{_NAN_PATTERN}' THEN double('NaN') END
    """


def nan_to_null(price: str) -> str:
    """Replace NaN, which marks a missing price, with null. Infinite prices are preserved."""
    return f"nanvl({price}, NULL)"


def is_finite(price: str) -> str:
    """Check whether a price is finite; return null for a null price."""
    return f"(abs({price}) < double('Infinity'))"


def is_finite_positive(price: str) -> str:
    """Check whether a price is finite and positive, as ratios and logarithms require."""
    return f"({price} > 0 AND {price} < double('Infinity'))"


def midpoint(low: str, high: str) -> str:
    """Return the mean of two non-negative values, avoiding overflow on large inputs."""
    return f"if({low} = {high}, {low}, {low} + ({high} - {low}) / 2)"


def ratio_exceeds_tolerance(ratio: str, tolerance: float) -> str:
    """Check whether a ratio is above `1 + tolerance` or below `1 - tolerance`.

    The bounds use decimal arithmetic, so a tolerance of 0.05 gives exactly 1.05 and 0.95.
    """
    return f"({ratio} > 1 + {tolerance}BD OR {ratio} < 1 - {tolerance}BD)"
