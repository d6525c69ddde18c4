"""Log-gamma for reports on the model (Spark SQL has none).

The argument is shifted up by eight with the recurrence
``lnG(z) = lnG(z + 8) - ln(z (z+1) ... (z+7))``; then follows the asymptotic (Stirling)
series, whose truncation error is below 1e-12 for arguments of at least eight.
Arguments must be positive.

``lgamma_sql`` produces SQL text over an argument expression (plain arithmetic that
stays inside whole-stage code generation); a large expression is far cheaper to hand
to Spark as one parsed string than as thousands of separate column operations.
"""

from __future__ import annotations

import math

_SHIFT = 8
_HALF_LOG_TWO_PI = repr(0.5 * math.log(2.0 * math.pi))


def lgamma_sql(z: str) -> str:
    """SQL for ln Gamma(z), z > 0, where ``z`` is SQL text."""
    z = f"({z})"
    prod = " * ".join([z] + [f"({z} + {i}D)" for i in range(1, _SHIFT)])
    y = f"({z} + {_SHIFT}D)"
    inv = f"(1D / {y})"
    inv2 = f"({inv} * {inv})"
    series = (
        f"{inv} * (1D/12 - {inv2} * (1D/360 - {inv2} * (1D/1260 - {inv2} * (1D/1680 - {inv2} * (1D/1188)))))"
    )
    return f"(({y} - 0.5D) * ln({y}) - {y} + {_HALF_LOG_TWO_PI}D + {series} - ln({prod}))"
