"""Exact SQL text for constants inlined into expressions.

Building a wide expression one ``lit`` at a time costs a round trip to the
JVM per literal; SQL text is parsed in one call.  Doubles are written in their
shortest round-trip form, so the parsed value is bit-for-bit the Python one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def double(x: float | None) -> str:
    """A double literal, or a typed null."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    x = float(x)
    if not math.isfinite(x):
        raise ValueError(f"cannot inline the non-finite value {x!r}")
    text = repr(x).upper().replace("E+", "E")
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def doubles(xs: Sequence[float | None]) -> str:
    """An array literal of doubles."""
    return "array(" + ", ".join(double(x) for x in xs) + ")"


def ints(xs: Sequence[int]) -> str:
    """An array literal of ints."""
    return "array(" + ", ".join(str(int(x)) for x in xs) + ")"
