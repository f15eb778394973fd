"""Independent pure-Python reference implementation of the library's parsing rules."""

import json
import math
import re
from datetime import datetime

_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?", re.A
)
_PRICE_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)", re.A | re.I
)


def parse_time(text) -> tuple[datetime | None, int | None, bool]:
    """Parse a timestamp into (wall-clock time, UTC offset in seconds, invalid flag)."""
    if text is None or isinstance(text, str) and not text.strip(" "):
        return None, None, False
    try:
        time = datetime.fromisoformat(_TIME_PATTERN.fullmatch(text.strip(" "))[0])
    except (AttributeError, TypeError, ValueError):
        return None, None, True
    offset = int(time.utcoffset().total_seconds()) if time.tzinfo else None
    if not 1900 <= time.year <= 2199 or abs(offset or 0) > 18 * 3600:
        return None, None, True
    return time.replace(tzinfo=None), offset, False


def parse_price(value) -> tuple[float | None, bool]:
    """Parse a JSON value into (price, invalid flag)."""
    is_numeric_string = isinstance(value, str) and _PRICE_PATTERN.fullmatch(
        value.strip(" ")
    )
    if not is_numeric_string and type(value) not in (int, float):
        return None, True
    return (None if math.isnan(float(value)) else float(value)), False


def parse_json_object(body: str | None) -> dict | None:
    """Parse the body, returning None unless it is exactly one valid JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def read_bars(body: str | None) -> list[tuple]:
    """Return the position, time, OHLC prices and invalid time/price flags per `values` element."""
    values = (parse_json_object(body) or {}).get("values")
    bars = []
    for position, element in enumerate(values if isinstance(values, list) else []):
        fields = element if isinstance(element, dict) else {}
        time, _, time_invalid = parse_time(fields.get("datetime"))
        parsed_prices = [
            parse_price(fields.get(name)) for name in ("open", "high", "low", "close")
        ]
        prices, invalid_flags = zip(*parsed_prices, strict=True)
        bars.append((position, time, *prices, time_invalid, any(invalid_flags)))
    return bars
