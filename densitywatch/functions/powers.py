"""The nine transaction features and the fixed exponents that make them look more Gaussian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine non-label fields in record order; positions in skip lists are
# 0-based indexes into this list.
FEATURES = [
    "step",
    "type_code",
    "amount",
    "name_orig",
    "old_balance_orig",
    "new_balance_orig",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
]

# Exponent applied to each of the nine fields, in the order above.
EXPONENTS = [0.5, 1.0, 0.1, 0.3, 0.1, 0.08, 0.3, 0.1, 0.1]

# The all-numeric layout has no type field: its eight features and exponents.
NUMERIC_FEATURES = [f for f in FEATURES if f != "type_code"]
NUMERIC_EXPONENTS = [e for f, e in zip(FEATURES, EXPONENTS) if f != "type_code"]

# Positions left out by default: type, amount, both account codes and the
# receiver balances, which leaves step, old_balance_orig and new_balance_orig.
DEFAULT_SKIP = [1, 2, 3, 6, 7, 8]

EXPONENT_BY_FEATURE = dict(zip(FEATURES, EXPONENTS))


def kept_positions(skip: list[int]) -> list[int]:
    """Positions 0-8 not in ``skip``, in increasing order; rejects bad skip lists."""
    bad = [p for p in skip if not isinstance(p, int) or p < 0 or p > 8]
    if bad:
        raise ValueError(f"skip positions must lie in 0-8, got {bad}")
    if len(set(skip)) != len(skip):
        raise ValueError(f"skip list repeats a position: {skip}")
    kept = [p for p in range(9) if p not in set(skip)]
    if not kept:
        raise ValueError("the skip list leaves no feature")
    return kept


def powered(col: Column | str, exponent: float) -> Column:
    """``col ** exponent``; 0 stays 0 and an exponent of 1 leaves the value as is."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    if exponent == 1.0:
        return c
    return F.pow(c, F.lit(exponent))
