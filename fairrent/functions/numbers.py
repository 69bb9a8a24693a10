"""Cleaning, parsing and formatting of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairrent.schema import quoted

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
PLAIN_DECIMAL = rf"\A{_DECIMAL}\z"
DECIMAL_WITH_EXPONENT = rf"\A{_DECIMAL}(?:[eE][+-]?[0-9]++)?\z"


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above every other value."""
    if isinstance(number, str):
        return F.expr(
            f"if(abs({quoted(number)}) < double('inf'), {quoted(number)}, null)"
        )
    # Modulo infinity keeps finite values and maps the rest to NaN, evaluating the input only once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse the whole string as a finite number, or return null. A plain cast would accept '2d'."""
    return finite(F.when(text.rlike(DECIMAL_WITH_EXPONENT), text.try_cast("double")))


def money(amount: Column) -> Column:
    """Format a decimal amount like '$2450.50', using half-even rounding to the cent."""
    return F.concat(F.lit("$"), F.bround(amount, 2).cast("string"))
