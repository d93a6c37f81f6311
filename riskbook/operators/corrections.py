"""Corrections for misspelt category values, found without comparing values in pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.parsing import trim_spaces
from riskbook.schema import RAW_CATEGORY_FIELDS
from riskbook.sources.store import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _halves(folded: Column) -> Column:
    """Six keys, at least one of which is shared by any two values that are alike.

    One edit leaves either the first or the second half of a value as it was.  The lengths
    of the two differ by one at most, so each value is cut as if it had any of three lengths.
    """
    def key(length: Column, half: str) -> Column:
        first = F.shiftright(length, 1)
        part = F.left(folded, first) if half == "first" else F.right(folded, length - first)
        return F.xxhash64(F.lit(half), length, part)

    lengths = [F.char_length(folded) + more for more in (-1, 0, 1)]
    return F.array(*[key(length, half) for length in lengths for half in ("first", "second")])


def _with_neighbours(values: DataFrame) -> DataFrame:
    """The values that share a half with another of their field; no other value can be alike."""
    known = values.withColumn("id", F.xxhash64("value"))
    halves = known.select("column_name", "id", F.explode(_halves(F.col("folded"))).alias("half"))
    shared = halves.groupBy("column_name", "half").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    ids = halves.join(shared, ["column_name", "half"], "left_semi").select("column_name", "id").distinct()
    return known.join(ids, ["column_name", "id"], "left_semi").select(*values.columns)


def _keys(folded: Column) -> Column:
    """What a value shares with those alike, as (key, role, opposite role).

    Values that differ in one character share the rest and its place.  A value with one
    character more than another shares the shorter one, as the "longer" of the two.
    """
    def key(kind: str, place: Column, rest: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(kind), place, rest), F.xxhash64(rest, place, F.lit(kind)))

    def without(i: Column) -> Column:
        return F.concat(F.substring(folded, F.lit(1), i - 1), F.substring(folded, i + 1, F.char_length(folded)))

    def entry(key: Column, role: str, other: str) -> Column:
        return F.struct(key.alias("key"), F.lit(role).alias("role"), F.lit(other).alias("other"))

    places = F.sequence(F.lit(1), F.char_length(folded))
    none = F.lit(0)
    return F.concat(
        F.array(entry(key("whole", none, folded), "shorter", "longer"), entry(key("same", none, folded), "same", "same")),
        F.transform(places, lambda i: entry(key("replaced", i, without(i)), "same", "same")),
        F.transform(places, lambda i: entry(key("whole", none, without(i)), "longer", "shorter")),
    )


def category_corrections(landed: DataFrame, fields: tuple = RAW_CATEGORY_FIELDS) -> DataFrame:
    """Values of the category fields that are probably meant to be another, more frequent one.

    Values are trimmed of spaces.  Two are alike if, ignoring the case of A-Z, one added,
    removed or replaced character turns one into the other.  Each value's suggestion is
    the most frequent of those alike and itself (ties: the least in binary order); values
    that are their own suggestion are left out.

    A value has as many keys as characters, each as long as the value.  They are made only
    for values that share a half with another, so long free texts in a field cost little.
    """
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("column_name"), trim_spaces(f).alias("value")) for f in fields]))
    # Grouped by as well, the folded value is worked out once and not again for each of its keys.
    folded = F.translate("value", _UPPER, _LOWER).alias("folded")
    values = materialize(
        landed.select(each).where("value <> ''").groupBy("column_name", "value", folded).agg(F.count(F.lit(1)).alias("rows")))
    keyed = _with_neighbours(values).select("column_name", "value", "rows", F.inline(_keys(F.col("folded"))))
    # The least struct has the most rows; values with one key are never put in one place.
    best = keyed.groupBy("column_name", "key", F.col("role").alias("other")).agg(
        F.min(F.struct((-F.col("rows")).alias("n"), F.col("value").alias("suggested_value"))).alias("best"))
    found = keyed.join(best, ["column_name", "key", "other"]).groupBy("column_name", "value", "rows").agg(
        F.min("best").alias("best"))
    return found.where(F.col("best.suggested_value") != F.col("value")).select(
        "column_name", "value", "rows", "best.suggested_value", (-F.col("best.n")).alias("suggested_rows"))
