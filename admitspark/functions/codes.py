"""Codes, ranks and grades: typed readings of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitspark.functions.text import strip_text
from admitspark.schemas import CODE_WIDTH


# Decimal notation with an optional exponent; a cast alone would also read '205f' and '2D'.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number(c: Column) -> Column:
    """Text in decimal notation as a double; NULL for anything else."""
    text = c.cast("string")
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def pad_code(c, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width`` characters.

    Longer values are cut to their first ``width`` characters ('12345' gives
    '1234'), as the cleaning jobs do; NULL stays NULL.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def format_code(c, width: int = CODE_WIDTH) -> Column:
    """Read a spreadsheet code as a number and zero-fill its integer part.

    '205.0', ' 205 ' and '0205' all give '0205'; longer numbers are never
    cut.  NULL, unreadable or non-finite values give NULL (never the text
    'null').
    """
    number = _number(_col(c))
    whole = F.when(~F.isnan(number) & (F.abs(number) < F.lit(9.0e18)),
                   number.try_cast("bigint"))
    return F.when(whole.isNotNull(), F.format_string(f"%0{width}d", whole))


def cast_option(c) -> Column:
    """Preference rank as an integer: text read as a number and truncated.

    '2' and '2.0' give 2; NULL, 'Opção' or anything else unreadable gives
    NULL instead of failing the job.
    """
    number = _number(_col(c))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(2.0 ** 31)),
                  number.try_cast("int"))


def parse_grade(c) -> Column:
    """Cut-off grade written with a decimal comma, as a double.

    Digits with at most one comma, surrounding white space ignored:
    '123,4' gives 123.4 and '97' gives 97.0.  The 'not available' label,
    NULL and any other text give NULL.
    """
    text = strip_text(c)
    return F.when(text.rlike(r"^[0-9]+(,[0-9]+)?$|^,[0-9]+$|^[0-9]+,$"),
                  F.regexp_replace(text, ",", ".").try_cast("double"))

