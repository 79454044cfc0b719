"""Exact quotients of decimal or integer columns."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Spark reduces the scale of a decimal product whose precision would exceed this limit.
_MAX_PRECISION = 38


@dataclass(frozen=True, eq=False)
class Ratio:
    """A quotient stored as a numerator and denominator until it is displayed or compared.

    Spark rounds decimal division, so rounding again or comparing with a threshold can give the
    wrong result. These methods avoid that error. All of them return null for a zero denominator.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: str, denominator: str) -> Ratio:
        """Create a ratio from two column names."""
        return cls(F.col(numerator), F.col(denominator))

    def or_zero(self) -> Ratio:
        """Default the ratio to 0 where either operand is null or the denominator is zero."""
        is_defined = self.numerator.isNotNull() & (self.denominator != 0)
        return Ratio(
            F.when(is_defined, self.numerator).otherwise(0),
            F.when(is_defined, self.denominator).otherwise(1),
        )

    def value(self) -> Column:
        """Return the quotient as a double."""
        return F.try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def percent(self) -> Column:
        """Return the unrounded percentage as a double."""
        return self._times(100).value()

    def rounded(self, scale: int) -> Column:
        """Return the quotient as a decimal, rounding half away from zero."""
        # Truncating with one guard digit preserves everything needed to round correctly.
        guard_scale = scale + 1
        scaled = self._times(10**guard_scale).numerator
        truncated = F.try_divide(
            scaled - F.try_mod(scaled, self.denominator), self.denominator
        )
        int_quotient = truncated.cast(DecimalType(_MAX_PRECISION - guard_scale - 1, 0))
        return F.round(int_quotient * Decimal(1).scaleb(-guard_scale), scale)

    def rounded_percent(self, scale: int = 2) -> Column:
        """Return the percentage as a decimal, rounding half away from zero."""
        return self._times(100).rounded(scale).cast(f"decimal(18,{scale})")

    def percent_text(self, scale: int, signed: bool = False) -> Column:
        """Format the rounded percentage as a string, e.g. ``9.85%`` or, if signed, ``+3.0%``."""
        percentage = self._times(100).rounded(scale)
        text = F.concat(percentage.cast("string"), F.lit("%"))
        return (
            F.concat(F.when(percentage > 0, "+").otherwise(""), text)
            if signed
            else text
        )

    def at_most(self, threshold: Decimal) -> Column:
        """Return whether the exact quotient is less than or equal to ``threshold``."""
        return self._side_of(threshold) <= 0

    def at_least(self, threshold: Decimal) -> Column:
        """Return whether the exact quotient is greater than or equal to ``threshold``."""
        return self._side_of(threshold) >= 0

    def _times(self, factor: int) -> Ratio:
        return Ratio(self.numerator * Decimal(factor), self.denominator)

    def _side_of(self, threshold: Decimal) -> Column:
        threshold_num, threshold_denom = threshold.as_integer_ratio()
        diff = self.numerator * Decimal(threshold_denom) - self.denominator * Decimal(
            threshold_num
        )
        return F.try_divide(F.signum(diff), F.signum(self.denominator))
