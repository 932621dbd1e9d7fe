"""Typed views of literals: lexical-space checks followed by safe casts.

A SPARQL operator applied to an ill-typed literal is an error, which these
functions express as NULL.  Spark's ``try_cast`` alone is too lenient
('yes' casts to true, '1.5' to a decimal integer), so every view first checks
the lexical form against the datatype's grammar, on the form trimmed of
spaces, and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripleflow.terms import (XSD_BOOLEAN, XSD_DATE, XSD_DATETIME, XSD_DECIMAL,
                              XSD_DOUBLE, XSD_DURATION, XSD_FLOAT, XSD_GYEAR,
                              XSD_INTEGER)

# Lexical grammars of the checked XML Schema datatypes (Java regex syntax).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|INF|-INF|NaN)\z"
BOOLEAN_PATTERN = r"^(true|false|1|0)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ZONED_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?\z"
DATETIME_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-5][0-9]):([0-5][0-9])"
                    r"(\.[0-9]+)?(Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?\z")
GYEAR_PATTERN = r"^[0-9]{4}\z"
DURATION_PATTERN = (r"^-?P(?=[0-9T])([0-9]+Y)?([0-9]+M)?([0-9]+D)?"
                    r"(T(?=[0-9])([0-9]+H)?([0-9]+M)?([0-9]+(\.[0-9]+)?S)?)?\z")

INTEGER_TYPE = DecimalType(38, 0)


def _lex(lexical: Column) -> Column:
    return F.trim(lexical)


def integer_value(lexical: Column, datatype: Column) -> Column:
    """The value of an xsd:integer literal as DECIMAL(38,0), NULL when ill-typed."""
    lex = _lex(lexical)
    ok = (datatype == XSD_INTEGER) & lex.rlike(INTEGER_PATTERN)
    return F.when(ok, lex.try_cast(INTEGER_TYPE))


def integer_text(lexical: Column, datatype: Column) -> Column:
    """The trimmed form of an xsd:integer literal of any size, NULL when ill-typed."""
    return F.when((datatype == XSD_INTEGER) & _lex(lexical).rlike(INTEGER_PATTERN), _lex(lexical))


def decimal_text(lexical: Column, datatype: Column) -> Column:
    """The trimmed form of an xsd:decimal literal of any size, NULL when ill-typed."""
    return F.when((datatype == XSD_DECIMAL) & _lex(lexical).rlike(DECIMAL_PATTERN), _lex(lexical))


def number_key(lexical: Column, datatype: Column) -> Column:
    """A struct that orders and equals as the number does, whatever its size or numeric type.

    The value is written as 0.digits times a power of ten, without zeros at
    either end of the digits, so 3, "03" and "3.0" have one key.  -INF and INF
    come first and last.  NULL for NaN, ill-typed forms and other datatypes.
    Powers of ten beyond 10**15 count as that one.
    """
    lex = _lex(lexical)
    form = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
    whole, part, power = (F.regexp_extract(lex, form, i) for i in (1, 2, 3))
    most = F.lit(10 ** 15)
    power = F.when(power == "", F.lit(0)).otherwise(F.coalesce(
        F.greatest(-most, F.least(most, power.try_cast("bigint"))), F.when(power.startswith("-"), -most).otherwise(most)))
    digits = F.regexp_replace(F.concat(whole, part), "^0+", "")
    power = power + F.char_length(digits) - F.char_length(part)
    digits = F.regexp_replace(digits, "0+$", "")
    negative = lex.startswith("-")
    infinite = lex.endswith("INF")
    sign = F.when(infinite, F.lit(2)).when(digits == "", F.lit(0)).otherwise(F.lit(1))
    # Of two negative numbers the one with the larger digits comes first; a longer one does, too.
    below = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    plain = infinite | (digits == "")
    key = F.struct(F.when(negative, -sign).otherwise(sign).alias("sign"),
                   F.when(plain, F.lit(0)).when(negative, -power).otherwise(power).cast("bigint").alias("power"),
                   F.when(plain, F.lit("")).when(negative, below).otherwise(digits).alias("digits"))
    return F.when(is_numeric(lexical, datatype) & (lex != "NaN"), key)


def boolean_value(lexical: Column, datatype: Column) -> Column:
    """The value of an xsd:boolean literal, NULL when ill-typed."""
    lex = _lex(lexical)
    ok = (datatype == XSD_BOOLEAN) & lex.rlike(BOOLEAN_PATTERN)
    return F.when(ok, lex.isin("true", "1"))


def date_value(lexical: Column, datatype: Column) -> Column:
    """The value of an xsd:date literal written YYYY-MM-DD naming a real day."""
    lex = _lex(lexical)
    ok = (datatype == XSD_DATE) & lex.rlike(DATE_PATTERN)
    return F.when(ok, F.try_to_date(lex, "yyyy-MM-dd"))


def is_valid_date(lexical: Column) -> Column:
    """A real calendar day, optionally followed by a time zone."""
    lex = _lex(lexical)
    day = F.regexp_extract(lex, ZONED_DATE_PATTERN, 1)
    return lex.rlike(ZONED_DATE_PATTERN) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()


def _datetime_fields(lexical: Column):
    lex = _lex(lexical)
    part = [F.regexp_extract(lex, DATETIME_PATTERN, i) for i in range(1, 9)]
    return lex, part


def datetime_local(lexical: Column) -> Column:
    """The date-time fields as written (no zone shift), as TIMESTAMP_NTZ; NULL when invalid."""
    lex, part = _datetime_fields(lexical)
    # Microseconds are the finest that a timestamp holds; the rest is cut off, so no field changes.
    seconds = F.concat(part[5], F.substring(part[6], 1, 7)).try_cast(DecimalType(16, 6))
    stamp = F.try_make_timestamp_ntz(part[0].try_cast("int"), part[1].try_cast("int"),
                                     part[2].try_cast("int"), part[3].try_cast("int"),
                                     part[4].try_cast("int"), seconds)
    return F.when(lex.rlike(DATETIME_PATTERN), stamp)


def datetime_zone(lexical: Column) -> Column:
    """TZ(): the zone as written ('Z', '+hh:mm' or '-hh:mm'), '' when there is none."""
    _, part = _datetime_fields(lexical)
    return part[7]


def zone_minutes(lexical: Column) -> Column:
    """The written offset from UTC in minutes: 0 for Z, NULL when there is none."""
    zone = datetime_zone(lexical)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(zone == "Z", F.lit(0)).when(zone.rlike(r"^[+-]"), sign * (
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))


def datetime_utc(lexical: Column, datatype: Column) -> Column:
    """An xsd:dateTime shifted to UTC (no zone is read as UTC), as TIMESTAMP_NTZ."""
    shifted = F.timestamp_add("MINUTE", -F.coalesce(zone_minutes(lexical), F.lit(0)), datetime_local(lexical))
    return F.when(datatype == XSD_DATETIME, shifted)


def datetime_instant(lexical: Column, datatype: Column) -> Column:
    """An xsd:dateTime as a TIMESTAMP, whatever the session's time zone; no zone is read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, datetime_utc(lexical, datatype)))


def datetime_fraction(lexical: Column) -> Column:
    """The digits of a date-time's fraction of a second, without zeros at the end."""
    _, part = _datetime_fields(lexical)
    return F.regexp_replace(F.substring(part[6], 2, 1 << 30), "0+$", "")


def is_valid_datetime(lexical: Column) -> Column:
    return datetime_local(lexical).isNotNull()


def is_numeric(lexical: Column, datatype: Column) -> Column:
    """isNumeric(): a numeric datatype with a valid lexical form."""
    lex = _lex(lexical)
    return ((datatype == XSD_INTEGER) & lex.rlike(INTEGER_PATTERN)
            | (datatype == XSD_DECIMAL) & lex.rlike(DECIMAL_PATTERN)
            | datatype.isin(XSD_DOUBLE, XSD_FLOAT) & lex.rlike(DOUBLE_PATTERN))


def is_well_typed(lexical: Column, datatype: Column) -> Column:
    """Whether a literal's form lies in its datatype's lexical space.

    Only the checked datatypes can be ill-typed; any other datatype is
    accepted as written.
    """
    lex = _lex(lexical)
    return (F.when(datatype == XSD_INTEGER, lex.rlike(INTEGER_PATTERN))
            .when(datatype == XSD_DECIMAL, lex.rlike(DECIMAL_PATTERN))
            .when(datatype.isin(XSD_DOUBLE, XSD_FLOAT), lex.rlike(DOUBLE_PATTERN))
            .when(datatype == XSD_BOOLEAN, lex.rlike(BOOLEAN_PATTERN))
            .when(datatype == XSD_DATE, is_valid_date(lexical))
            .when(datatype == XSD_DATETIME, is_valid_datetime(lexical))
            .when(datatype == XSD_GYEAR, lex.rlike(GYEAR_PATTERN))
            .when(datatype == XSD_DURATION, lex.rlike(DURATION_PATTERN))
            .otherwise(F.lit(True)))


CHECKED_DATATYPES = [XSD_INTEGER, XSD_DECIMAL, XSD_DOUBLE, XSD_FLOAT, XSD_BOOLEAN,
                     XSD_DATE, XSD_DATETIME, XSD_GYEAR, XSD_DURATION]
