"""Column expressions that turn raw landing text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent. It ends with
# the text: "$" would let a line break follow.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_MAX_DOUBLE = sys.float_info.max


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and case stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" "))


def parse_number(col: Column | str) -> Column:
    """Parse text as a finite double; junk, NaN, Infinity, empty and NULL give NULL."""
    text = trim_spaces(col)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Exponents beyond the double range overflow to infinity: not finite.
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def parse_integer(col: Column | str) -> Column:
    """Parse text as a number and truncate it toward zero; NULL outside int range."""
    return parse_number(col).try_cast("int")


def parse_typed(col: Column | str, type_name: str) -> Column:
    """Parse a raw numeric field to ``int`` or ``double``."""
    if type_name == "int":
        return parse_integer(col)
    if type_name == "double":
        return parse_number(col)
    raise ValueError(f"unsupported numeric type {type_name!r}")


def is_finite(col: Column | str) -> Column:
    """True for a finite double, False for NaN or +-Infinity, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) <= F.lit(_MAX_DOUBLE))
