"""Per-group least-squares linear regression, built from aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import as_column, safe_divide


class LinearFit:
    """Least-squares fit of integer ``x`` and ``y`` values. Rows with a null ``x`` are ignored.

    Unlike ``regr_slope``, it sums integers and divides only once, so the result is independent of
    row order and a constant series has a slope of exactly 0.
    """

    def __init__(self, x: Column | str, y: Column | str) -> None:
        x = as_column(x).cast("bigint")
        y = F.when(x.isNotNull(), as_column(y))
        self._n = F.count(x)
        self._sum_x = F.sum(x)
        self._sum_y = F.sum(y).cast("decimal(19,0)")
        self._spread = self._n * F.sum(x * x) - self._sum_x * self._sum_x
        self._rise = (
            self._n * F.sum(x * y).cast("decimal(19,0)") - self._sum_x * self._sum_y
        )

    def slope(self) -> Column:
        """Return the slope, or null if there are fewer than two distinct ``x`` values."""
        return safe_divide(self._rise, self._spread)

    def at(self, x: Column) -> Column:
        """Return the predicted value at ``x``."""
        scaled_deviation = self._n * x - self._sum_x
        return safe_divide(
            self._sum_y * self._spread + self._rise * scaled_deviation,
            self._n * self._spread,
        )
