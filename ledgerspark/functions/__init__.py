"""Column helpers: blank-aware arithmetic, ratios, status and caption texts."""

from ledgerspark.functions.expressions import (arrow, div, fixed, guard, money, month_index,
                                               pct1, pp2, rel, status, sub, when_sum)

__all__ = ["arrow", "div", "fixed", "guard", "money", "month_index", "pct1", "pp2", "rel",
           "status", "sub", "when_sum"]
