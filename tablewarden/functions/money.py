"""Exact monetary arithmetic. Amounts stay decimal from line item to report and are rounded once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_mod, when

MONEY_TYPE = "decimal(38,2)"


def sum_net_amount() -> Column:
    """Sum quantity times price, net of the percentage discount, without rounding.

    The sum is multiplied by 0.01 once per group because decimal division would round.
    """
    return expr("sum(quantity * (price * (100.00 - discount_pct))) * 0.01")


def to_money(amount: Column | str) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Like `to_money`, but return 0.00 for null, such as a sum over no line items."""
    return to_money(coalesce(amount, lit(0)))


def rounded_ratio(numerator: Column, count: Column, places: int) -> Column:
    """Divide by a positive count and round once, ties away from zero. Return null if count is 0.

    Spark rounds wide decimal quotients to six places, and double rounding gives wrong results for
    values just below a tie. Subtracting the remainder first makes the division exact.
    """
    scale_factor = 10**places
    divisor = count.cast("decimal(20,0)") * 2
    dividend = F.abs(numerator).cast(MONEY_TYPE) * (2 * scale_factor) + count
    magnitude = try_divide(
        dividend - try_mod(dividend, divisor), divisor * scale_factor
    )
    return (
        when(numerator < 0, -magnitude)
        .otherwise(magnitude)
        .cast(f"decimal(38,{places})")
    )
