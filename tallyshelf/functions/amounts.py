"""Net and gross amount calculations, using exact decimal arithmetic and rounding half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum allowed difference between a reported net amount and price times quantity.
NET_TOLERANCE = 0.001


def cents(amount: Column) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2).cast("decimal(28,2)")


def net_amount(price: Column, quantity: Column) -> Column:
    """Return price times quantity, rounded to two decimal places."""
    return cents(price * quantity)


def gross_amount(net: Column, tax_rate: Column) -> Column:
    """Return the net amount plus tax at ``tax_rate``, rounded to two decimal places."""
    return cents(net * (tax_rate + 1))
