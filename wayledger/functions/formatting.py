"""Message formatting that must match Python's fixed-point text exactly.

Python's ``f"{x:.2f}"`` rounds the exact binary value of a double, while
Spark's ``format_string``/decimal casts round its shortest decimal form, so
values such as 2.675 print differently.  Alert messages are compared as text,
so the rounding here follows the binary value, in built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1 cuts a double into two halves whose products with a small number are exact.
_HALVING = 134217729.0
# Up to here a value times 1,000 still has all digits before the point.
_EXACT_BELOW = 1e12


def fixed(value: Column, digits: int) -> Column:
    """``value`` as fixed-point text with 1 to 3 ``digits`` decimals, rounded like Python.

    Null and NaN give null. From 10^12 on, Spark's own formatting is used. Negative zero has no sign.
    """
    number = value.cast("double")
    size, scale = F.abs(number), float(10**digits)
    scaled = size * scale
    high = size * _HALVING - (size * _HALVING - size)
    # What the product lost in rounding decides values that seem to lie halfway.
    lost = (high * scale - scaled) + (size - high) * scale
    whole = F.floor(scaled)
    rest = scaled - whole
    up = (rest > 0.5) | ((rest == 0.5) & ((lost > 0) | ((lost == 0) & (whole % 2 == 1))))
    units = F.lpad((whole + F.when(up, 1).otherwise(0)).cast("string"), 20, "0")
    before = F.regexp_replace(F.substring(units, 1, 20 - digits), "^0+(?=.)", "")
    text = F.concat(F.when(number < 0, "-").otherwise(""), before, F.lit("."), F.substring(units, 21 - digits, digits))
    plain = F.when(size < _EXACT_BELOW, text).otherwise(F.format_string(f"%.{digits}f", number))
    return F.when(number.isNotNull() & ~F.isnan(number), plain)
