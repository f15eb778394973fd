"""Helpers for building SQL expressions."""


def struct(*expressions: str) -> str:
    """Build a struct that compares and sorts by its fields, left to right, with nulls equal."""
    return f"struct({', '.join(expressions)})"


def pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown so that downstream filters reuse an expensive expression's result.

    Catalyst pushes a filter below the projection it depends on by inlining the expression into
    the filter, once per reference. It does not do so through a generator.
    """
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
