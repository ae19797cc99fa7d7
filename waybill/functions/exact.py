"""Deterministic sums and ratios that do not depend on partitioning.

Amounts are stored as doubles, whose sums depend on the order of addition and round incorrectly at ties.
These functions treat each double as its printed decimal value, round once (half away from zero), and
cast back to double only at the end. The formulas are independent of the magnitude of the total.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this large are not plausible amounts and could overflow a decimal sum. See ``Total.excess``.
_DECIMAL_RANGE = "1e18D"
_TOTAL_TYPE = "decimal(33, 6)"


@dataclass(frozen=True)
class Total:
    """A sum of doubles, split into three additive components that can be re-aggregated.

    ``coarse`` is a decimal with scale 6, and ``fine`` holds the remainder as a decimal with scale 18.
    ``excess`` is the floating-point sum of values outside the decimal range, so they are reflected in
    the result without failing the job. It is 0 for valid data.
    """

    coarse: Column
    fine: Column
    excess: Column

    @classmethod
    def of(cls, column_name: str) -> "Total":
        """Aggregate a double column into a ``Total``; 0 if the group has no values.

        Casting every value to a decimal is about four times slower than summing doubles, so billions,
        units and millionths are summed as integers, and only values with more digits are cast.
        """
        value = f"`{column_name}`"
        int_part = f"CAST({value} AS BIGINT)"
        fraction = f"CAST(CAST({value} AS DECIMAL(36, 18)) - CAST({int_part} AS DECIMAL(18, 0)) AS DECIMAL(24, 18))"
        use_fast_path = f"abs({value}) < 1e9 AND rint({value} * 1e6) / 1e6 = {value}"
        fast_expr = f"rint(({value} - {int_part}) * 1e6)"
        decimal_expr = f"{fraction} * 1000000"
        millionths = f"IF({use_fast_path}, CAST({fast_expr} AS BIGINT), CAST({decimal_expr} AS BIGINT))"

        def sum_in_range(expr: str, data_type: str = "decimal(19, 0)") -> Column:
            return F.expr(f"sum(IF(abs({value}) < {_DECIMAL_RANGE}, {expr}, 0))").cast(
                data_type
            )

        int_sum = sum_in_range(f"{int_part} DIV 1000000000") * 10**9 + sum_in_range(
            f"{int_part} % 1000000000"
        )
        return cls(
            (int_sum + sum_in_range(millionths) * Decimal("0.000001")).cast(
                _TOTAL_TYPE
            ),
            sum_in_range(
                f"IF({use_fast_path}, 0D, CAST({fraction} % 0.000001 AS DOUBLE))",
                "decimal(26, 18)",
            ),
            F.sum(F.coalesce(decimal_overflow_value(column_name), F.lit(0.0))),
        )

    @classmethod
    def stored(cls, prefix: str) -> "Total":
        """Rebuild a total from the component columns produced by ``columns(prefix)``."""
        return cls(*(F.col(f"{prefix}_{field.name}") for field in fields(cls)))

    def columns(self, prefix: str) -> list[Column]:
        return [
            column.alias(f"{prefix}_{component}")
            for component, column in vars(self).items()
        ]

    def map(self, function: Callable[[Column], Column]) -> "Total":
        """Apply ``function`` to each component. It must preserve additivity, as a sum does."""
        return Total(*map(function, vars(self).values()))

    def rounded(self) -> "Total":
        """Return the total rounded to cents."""
        return Total(F.round(self._decimal(), 2), F.lit(0), self.excess)

    def money(self) -> Column:
        """Return the total rounded to cents, as a double."""
        return self.rounded().coarse.cast("double") + self.excess

    def mean(self, count: Column, scale: int = 2) -> Column:
        return rounded_ratio(self._decimal(), count, scale) + F.try_divide(
            self.excess, count
        )

    def percent_of(self, denominator: "Total") -> Column:
        """Return this total as a percentage of ``denominator`` to two places, rounding both to cents first."""
        exact_pct = rounded_percent(self.rounded().coarse, denominator.rounded().coarse)
        is_in_range = (self.excess == 0) & (denominator.excess == 0)
        return F.when(is_in_range, exact_pct).otherwise(
            F.round(percent(self.money(), denominator.money()), 2)
        )

    def _decimal(self) -> Column:
        """Combine ``coarse`` and ``fine`` into a decimal that rounds like their exact sum at scales up to 4.

        Any nonzero digits past the fifth decimal place are replaced by a single 5, which keeps the result
        on the same side of every rounding boundary.
        """
        step = Decimal("0.00001")
        coarse = self.coarse.cast(_TOTAL_TYPE)
        remainder = coarse % step + self.fine.cast("decimal(26, 18)")
        midpoint = ((F.floor(remainder, 5) + F.ceil(remainder, 5)) / 2).cast(
            "decimal(15, 6)"
        )
        return (coarse - coarse % step + midpoint).cast(_TOTAL_TYPE)


def decimal_overflow_value(column_name: str) -> Column:
    """Return a double column's value if it is outside the supported decimal range, otherwise null."""
    return F.expr(
        f"IF(abs(`{column_name}`) >= {_DECIMAL_RANGE}, `{column_name}`, NULL)"
    )


def money_sum(column_name: str) -> Column:
    """Sum a double column and round to cents; 0 if the group has no values."""
    return Total.of(column_name).money()


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integer or decimal columns exactly and round once; null for a zero denominator.

    Decimal division would cause double rounding by turning 0.00499999... into a tie. To avoid this, the
    numerator is truncated so that the quotient is a multiple of half a unit in the last place.
    """
    half_step = F.lit(Decimal(5).scaleb(-scale - 1))
    truncated_numerator = numerator - F.try_mod(numerator, denominator * half_step)
    return F.round(F.try_divide(truncated_numerator, denominator), scale).cast("double")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the exact percentage, rounded once to two decimal places; null for a zero denominator."""
    return rounded_ratio(numerator * Decimal(100), denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double; null for a zero denominator."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))
