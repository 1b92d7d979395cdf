"""Column expressions that read price-check messages.

A message body is a JSON object with `stock_price` (a JSON number or a string
holding a decimal number, meant to lie in 0 to 100), `qty` (a JSON integer or a
string of digits) and `timestamp`. The body is parsed once; a corrupt-record
column marks bodies that are cut off or are not JSON objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent (JSON numbers are rendered with one when very small or large).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_TEXT = r"^[0-9]+$"
BODY_FIELDS = "stock_price string, qty string, _corrupt string"
PRICE_LOW, PRICE_HIGH = 0.0, 100.0
THRESHOLD = 50.0


def parse_body(body: str = "body") -> Column:
    """The body's stock_price and qty as text, plus `_corrupt` for broken bodies."""
    return F.from_json(F.col(body), BODY_FIELDS,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})


def is_object(body: Column, parsed: Column) -> Column:
    """True when the body is a complete JSON object."""
    return (
        body.isNotNull()
        & parsed.isNotNull()
        & parsed["_corrupt"].isNull()
        & F.ltrim(body).startswith("{")
    )


def price_value(parsed: Column) -> Column:
    """stock_price as a double when it is numeric text, else null."""
    text = parsed["stock_price"]
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def price_decimal(parsed: Column) -> Column:
    """stock_price rounded to 4 decimals, from its text."""
    return parsed["stock_price"].try_cast("decimal(18,4)")


def price_is_valid(parsed: Column) -> Column:
    p = price_value(parsed)
    return p.isNotNull() & (p >= PRICE_LOW) & (p <= PRICE_HIGH)


def quantity_value(parsed: Column) -> Column:
    """qty as a positive integer when it is a JSON integer or a string of digits."""
    text = parsed["qty"]
    q = F.when(text.rlike(DIGITS_TEXT), text.try_cast("bigint"))
    return F.when(q >= 1, q)


def signal(price: Column) -> Column:
    """'buy' at or below the threshold, 'sell' above."""
    return F.when(price <= F.lit(THRESHOLD), "buy").otherwise("sell")
