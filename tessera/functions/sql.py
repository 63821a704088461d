"""Helpers that write constants as Spark SQL text.

Large constant expressions (a fitted model, a list of centroids) are written as SQL
text and parsed once, instead of being assembled node by node through the Python
API, which costs one round trip into the JVM per node.
"""

from __future__ import annotations


def double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def double_array(values) -> str:
    return "array(" + ", ".join(double_literal(v) for v in values) + ")"
