"""Exact arithmetic on decimal literals, whose digits one DECIMAL column may not hold.

Numbers are texts in plain notation.  Inside, a number is a pair of integers:
``whole`` plus ``part`` units of 10**-28.  A number with over 38 digits before
the point or 28 behind it, or a product of over 38 digits, has no result (NULL),
never a rounded one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Digits behind the point that sums keep.
PLACES = 28
_INTEGER = DecimalType(38, 0)


def _integer(value: int) -> Column:
    return F.lit(str(value)).cast(_INTEGER)


def _digits(text: Column) -> tuple[Column, Column, Column]:
    """Sign, digits before the point, and digits behind it without zeros at the end."""
    whole = F.regexp_extract(text, r"^ *[+-]?([0-9]*)", 1)
    part = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]*)", 1), "0+$", "")
    return F.when(F.trim(text).startswith("-"), "-").otherwise(""), whole, part


def number_parts(text: Column) -> Column:
    """(whole, part) of a number in plain notation, with 0 <= part < 1."""
    sign, whole, part = _digits(text)
    fits = F.char_length(part) <= PLACES
    pair = F.struct(F.concat(sign, F.lit("0"), whole).try_cast(_INTEGER).alias("whole"),
                    F.concat(sign, F.rpad(part, PLACES, "0")).try_cast(_INTEGER).alias("part"))
    return _carried(F.when(fits, pair))


def _carried(pair: Column) -> Column:
    """Move whole units out of ``part``."""
    part = F.pmod(pair["part"], _integer(10 ** PLACES))
    units = F.try_divide(pair["part"] - part, _integer(10 ** PLACES)).cast(_INTEGER)
    whole = F.try_add(pair["whole"], units).cast(_INTEGER)
    return F.when(whole.isNotNull() & part.isNotNull(), F.struct(whole.alias("whole"), part.cast(_INTEGER).alias("part")))


def exact_product(integer: Column, decimal: Column) -> Column:
    """An integer text times a decimal text, as text."""
    sign, whole, part = _digits(decimal)
    product = F.try_multiply(F.trim(integer).try_cast(_INTEGER), F.concat(sign, F.lit("0"), whole, part).try_cast(_INTEGER)).cast("string")
    digits = F.regexp_replace(product, "^-", "")
    digits = F.lpad(digits, F.greatest(F.char_length(digits), F.char_length(part) + 1), F.lit("0"))
    point = F.char_length(digits) - F.char_length(part)
    return F.concat(F.when(product.startswith("-"), "-").otherwise(""), F.substring(digits, F.lit(1), point), F.lit("."),
                    F.substring(digits, point + 1, F.char_length(part)))


def exact_sum(text: Column) -> Column:
    """Aggregate: the sum of number texts as (whole, part); NULL if one does not fit or there is none."""
    pair = number_parts(text)
    total = F.struct(F.try_sum(pair["whole"]).alias("whole"), F.try_sum(pair["part"]).alias("part"))
    return _carried(F.when(F.count(text) == F.count(pair), total))


def plain_text(pair: Column) -> Column:
    """The shortest plain notation: no zeros that could be left out, and no point behind an integer."""
    below = (pair["whole"] < 0) & (pair["part"] > 0)
    whole = F.when(below, -pair["whole"] - 1).otherwise(F.abs(pair["whole"])).cast(_INTEGER)
    part = F.when(below, _integer(10 ** PLACES) - pair["part"]).otherwise(pair["part"]).cast(_INTEGER)
    digits = F.regexp_replace(F.concat(F.lit("."), F.lpad(part.cast("string"), PLACES, "0")), r"\.?0*$", "")
    return F.concat(F.when(pair["whole"] < 0, "-").otherwise(""), whole.cast("string"), digits)


def exact_mean(pair: Column, count: Column) -> Column:
    """A sum divided by ``count`` and rounded to two decimals, halves upward, as (whole, part)."""
    # floor((200 sum + count) / (2 count)) hundredths; what lies below a unit of 200 sum cannot change the floor.
    hundred, twice = _integer(100), (2 * count).cast(_INTEGER)
    fine = (pair["part"] * 200).cast(_INTEGER)
    units = F.try_divide(fine - F.pmod(fine, _integer(10 ** PLACES)), _integer(10 ** PLACES)).cast(_INTEGER)
    top = F.try_add(F.try_multiply(pair["whole"], _integer(200)), units + count).cast(_INTEGER)
    cents = F.try_divide(top - F.pmod(top, twice), twice).cast(_INTEGER)
    rest = F.pmod(cents, hundred)
    return F.struct(F.try_divide(cents - rest, hundred).cast(_INTEGER).alias("whole"),
                    (rest * _integer(10 ** (PLACES - 2))).cast(_INTEGER).alias("part"))


def exact_ceil(pair: Column) -> Column:
    """The least integer that is not smaller."""
    return (pair["whole"] + F.when(pair["part"] > 0, 1).otherwise(0)).cast(_INTEGER)


def exact_round(pair: Column) -> Column:
    """The nearest integer, halves toward positive infinity (-2.5 gives -2)."""
    return (pair["whole"] + F.when(pair["part"] * 2 >= _integer(10 ** PLACES), 1).otherwise(0)).cast(_INTEGER)
