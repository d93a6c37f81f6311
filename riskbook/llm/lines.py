"""Dropping boilerplate lines: templates that recur across documents, found with a fixed-depth parse tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.components import connected_components
from riskbook.llm.storage import SharedTables

#: Leading tokens that, after the token count, lead to a leaf of the tree.
DEPTH = 3
#: Share of a line's tokens that its template must fix.
FIXED = 0.7
ANY = "<*>"
#: Word pairs that stand for a text, those that take part in the search, and how many neighbours make a band.
SKETCH, SEARCHED, BAND = 64, 16, 3
#: Share of these that near copies have in common at least, and how many missing in a row show a passage of a text's own.
ALIKE, OWN_PASSAGE = 0.6, 8


def _words(line: Column) -> Column:
    """What blanks separate; a single character to split at is many times faster than a pattern."""
    return F.split(F.trim(line), " ")


def _tokens(words: Column) -> Column:
    """Tokens of a line; a word with a digit is a variable field."""
    return F.transform(words, lambda w: F.when(w.rlike(r"\d"), ANY).otherwise(w))


def _leaf(words: Column) -> Column:
    return F.xxhash64(F.size(words), _tokens(F.slice(words, 1, DEPTH)))


def _resembles(a: str, b: str, greatest: str) -> Column:
    """Whether sketch ``a`` has most of its pairs in sketch ``b``, and no long run of others.

    Pairs beyond the ``greatest`` of ``b`` are passed over, as ``b`` says nothing about them.
    """
    known = F.filter(a, lambda x: x <= F.col(greatest))
    missing = F.size(F.array_except(known, F.col(b)))
    found = F.array_join(F.transform(known, lambda x: F.array_contains(b, x).cast("int")), "")
    return (missing <= (1 - ALIKE) * F.size(known)) & ((missing < OWN_PASSAGE) | ~F.contains(found, F.lit("0" * OWN_PASSAGE)))


def near_copies(texts: DataFrame, tables: SharedTables) -> DataFrame:
    """``node`` and ``root``: texts with near copies, by hash, and what all copies of one text share.

    ``texts`` are different ones, with their hash as ``id``.  A text's word pairs with the
    smallest hashes are a fair sample of them.  Texts with
    the same :data:`BAND` neighbours in hash order are compared with the first such text.
    Edits leave gaps all over a copy's sample, in the order of the text.  Unlike pages
    around a common notice, however long, miss each other's own passages in one piece.
    """
    words = texts.select("id", _words(F.col("text")).alias("words"))
    pairs = words.select("id", F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b)).alias("pairs"))
    ordered = pairs.withColumn("least", F.array_distinct(F.slice(F.sort_array("pairs"), 1, SKETCH)))
    greatest = F.try_element_at("least", F.lit(-1))
    sketches = tables.write(ordered.select("id", "least", greatest.alias("greatest"), F.filter("pairs", lambda x: x <= greatest).alias("sketch")))
    starts = F.sequence(F.lit(1), F.greatest(F.least(F.size("least"), F.lit(SEARCHED)) - BAND + 1, F.lit(1)))
    bands = sketches.select("id", F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("least", i, BAND)))).alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = bands.join(first, "band").where("id <> first").select("id", "first").distinct()
    one = sketches.select("id", F.col("sketch").alias("a"), F.col("greatest").alias("greatest_a"))
    other = one.toDF("first", "b", "greatest_b")
    links = met.join(one, "id").join(other, "first").where(_resembles("a", "b", "greatest_b") & _resembles("b", "a", "greatest_a"))
    return connected_components(links.select("id", "first").toDF("a", "b"), tables)


def recurring_lines(docs: DataFrame, min_docs: int, tables: SharedTables) -> DataFrame:
    """Lines whose template occurs in at least ``min_docs`` unlike texts; near copies count once.

    Returns ``key`` (two hashes of the whole text) and ``line`` (its number from 0).

    The tree's first level is a line's token count, the next its leading tokens.  Most
    lines end in leaves of their own, so only texts with lines in well-filled leaves are
    looked at again, each different text once.
    """
    keyed = docs.where("text is not null").select(text_key("text").alias("key"), "text")
    leaves = F.transform(F.split("text", "\n"), lambda x: F.when(F.trim(x) != "", _leaf(_words(x))))
    placed = tables.write(keyed.select("key", F.posexplode(leaves).alias("line", "leaf")).where("leaf is not null"))
    filled = placed.groupBy("leaf").agg(F.count_distinct("key.a").alias("texts")).where(F.col("texts") >= min_docs)
    marked = placed.join(filled.select("leaf"), "leaf").groupBy("key").agg(F.collect_set(F.struct("line", "leaf")).alias("lines"))
    texts = tables.write(keyed.join(marked, "key").dropDuplicates(["key"]))
    value = F.transform("lines", lambda x: F.struct(x.line.alias("line"), x.leaf.alias("leaf"), F.get("parts", x.line).alias("value")))
    found = texts.withColumn("parts", F.split("text", "\n")).select("key", F.inline(value))
    found = tables.write(found.withColumn("same", F.xxhash64(_tokens(_words(F.col("value"))))))
    copies = near_copies(texts.select(F.col("key.a").alias("id"), "text"), tables)
    origins = found.join(copies, F.col("key.a") == F.col("node"), "left").withColumn("origin", F.coalesce("root", "key.a"))
    variants = tables.write(origins.groupBy("leaf", "same", "origin").agg(F.first("value").alias("value")))
    recurring = recurring_variants(variants, min_docs)
    return found.join(recurring, ["leaf", "same"], "left_semi").select("key", "line")


def recurring_variants(variants: DataFrame, min_docs: int) -> DataFrame:
    """``leaf`` and ``same`` of the lines whose template has ``min_docs`` origins or more.

    ``variants`` has each different line of a leaf (``same`` stands for its tokens) once
    per ``origin``.  A token's support is the number of origins with that token at that
    place of the leaf.  The most frequent tokens of a line make up its template, as many
    as it must fix and all others of at least half their support; what stands in the other
    places is a variable field.  So lines need not be compared with each other, and a leaf
    may have any number of templates.
    """
    busy = variants.groupBy("leaf").agg(F.count_distinct("origin").alias("docs")).where(F.col("docs") >= min_docs)
    kept = variants.join(busy, "leaf").withColumn("tokens", _tokens(_words(F.col("value"))))
    # The leading tokens are those of the leaf; a row of their own stands for them.
    places = F.posexplode(F.concat(F.array(F.lit(ANY)), F.slice("tokens", DEPTH + 1, F.size("tokens")))).alias("place", "token")
    tokens = kept.select("leaf", "same", "origin", places)
    support = tokens.groupBy("leaf", "place", "token").agg(F.count_distinct("origin").alias("support")).where(F.col("support") >= min_docs)
    sizes = variants.groupBy("leaf", "same").agg(F.size(_words(F.first("value"))).alias("size"))
    common = tokens.groupBy("leaf", "same", "place", "token").agg(F.lit(1)).join(support, ["leaf", "place", "token"])
    fixed = (
        common.groupBy("leaf", "same")
        .agg(F.sort_array(F.collect_list(F.struct("support", "place", "token")), asc=False).alias("fixed"))
        .join(sizes, ["leaf", "same"])
    )
    # How many of the tokens after the leading ones a template must fix, and the leaf's own row.
    needed = F.ceil(F.col("size") * FIXED).cast("int") - F.least(F.col("size"), F.lit(DEPTH)) + 1
    least = F.get(F.col("fixed.support"), F.greatest(needed, F.lit(1)) - 1)
    template = F.xxhash64(F.sort_array(F.transform(F.filter("fixed", lambda t: t.support * 2 >= F.col("least")), lambda t: F.struct(t.place, t.token))))
    lines = fixed.withColumn("least", least).where("least is not null").select("leaf", "same", template.alias("template"))
    shared = (
        variants.join(lines, ["leaf", "same"])
        .groupBy("leaf", "template")
        .agg(F.count_distinct("origin").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )
    return lines.join(shared, ["leaf", "template"], "left_semi").select("leaf", "same")


def text_key(text) -> Column:
    """128 bits that stand for a whole text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def drop_boilerplate(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines whose template recurs in ``min_docs`` unlike texts or more.

    Equal texts and near copies count once, so a document does not lose lines for having
    been copied; a notice counts wherever it stands, also where it is longer than the rest
    of its page.  Blank lines stay.  Null texts stay null, empty ones empty, repeated rows
    are all returned, an empty table gives an empty one, and texts may be of any length.
    All columns are kept, whatever their names.
    """
    tables = SharedTables(docs.sparkSession)
    dropped = recurring_lines(docs.select("text"), min_docs, tables).groupBy("key").agg(F.collect_set("line").alias("lines"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_key("text").alias("key"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNotNull(), kept).otherwise(F.col("row.text"))
    return rows.join(dropped, "key", "left").select("row", text.alias("left")).select(
        *[F.col("left" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]
    )
