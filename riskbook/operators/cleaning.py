"""Bronze to silver: parse, trim, drop incomplete rows, keep one row per loan,
apply the value rules, and explain every row that does not make it.

The only shuffle is the per-loan deduplication, which is an aggregation
(``max`` over a struct ordered by the survivor key).  Spark aggregates it
partially on the map side, so a hot id -- the intake channel that stamps a
placeholder id on a tenth of all rows -- reaches the shuffle as one row per
map task instead of one row per application.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.parsing import parse_typed, trim_spaces
from riskbook.schema import (
    CANONICAL_NAMES,
    LINEAGE_FIELDS,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    RAW_NUMERIC_FIELDS,
    RAW_NUMERIC_TYPES,
    SILVER_FIELDS,
    VALUE_RULES,
    Rule,
)
from riskbook.sources.store import materialize

# Survivor order among rows of one loan id: latest submission, then the
# greatest file name, then the greatest line number.
SURVIVOR_ORDER = ("submitted_at", "source_file", "line_no")


def stamp_ingestion(raw: DataFrame, at: Column | None = None, source: str | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``, one value for the whole run.  With
    ``source``, ``source_file`` is set to that configured path (for inputs
    that do not record their own file)."""
    stamped = raw.withColumn("ingestion_timestamp", at if at is not None else F.current_timestamp())
    return stamped.withColumn("source_file", F.lit(source)) if source is not None else stamped


def parsed_columns(categories=None) -> list[Column]:
    """Canonical, typed loan columns computed from the raw headers.

    ``categories`` limits the category columns carried along (all when None);
    the numeric columns are always parsed, since cleaning needs every one.
    """
    cols = [F.col("LoanID").alias("loan_id")]
    for raw in RAW_FIELDS[1:]:
        name = CANONICAL_NAMES[raw]
        if raw in RAW_NUMERIC_TYPES:
            cols.append(parse_typed(raw, RAW_NUMERIC_TYPES[raw]).alias(name))
        elif categories is None or name in categories:
            cols.append(trim_spaces(raw).alias(name))
    return cols


def parse_loans(bronze: DataFrame, categories=None) -> DataFrame:
    """Typed, trimmed loan rows with lineage, one per bronze row.  Category
    columns not in ``categories`` (when given) are left out, so the scan
    never reads them."""
    return bronze.select(*parsed_columns(categories), *LINEAGE_FIELDS)


def complete(col_names=NUMERIC_FIELDS) -> Column:
    """True when every numeric column parsed."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in col_names])


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any of the ten numeric columns."""
    return parsed.filter(complete())


def latest_per_loan(rows: DataFrame, key: str = "loan_id", eligible: Column | None = None,
                    group: tuple = ()) -> DataFrame:
    """Keep one row per ``key`` (NULL is one key), within each value of the
    ``group`` columns: the greatest by SURVIVOR_ORDER among rows where
    ``eligible`` holds (all rows when it is None).

    Rows sharing file and line are identical copies, so the survivor is unique
    up to a copy.  Implemented as a grouped ``max`` of a struct whose leading
    fields are the survivor order, which Spark pre-aggregates per map task.
    Ineligible rows enter the aggregate as NULL, which ``max`` skips, rather
    than through a filter: a filter would be pushed down into the scan and
    take the parsing with it, while this way parsing runs wherever the rows
    are, after any repartitioning.
    """
    keys = [*group, key]
    rest = [c for c in rows.columns if c not in keys and c not in SURVIVOR_ORDER]
    candidate = F.struct(*SURVIVOR_ORDER, *rest)
    if eligible is not None:
        candidate = F.when(eligible, candidate)
    picked = rows.groupBy(*keys).agg(F.max(candidate).alias("_best")).filter(F.col("_best").isNotNull())
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in rows.columns if c not in keys]).select(
        *rows.columns
    )


def rule_passes(rule: Rule, columns: dict | None = None) -> Column:
    """A boolean column: True when the row passes ``rule``.

    ``columns`` optionally maps a canonical column name to the Column to test.
    """
    c = columns[rule.column] if columns else F.col(rule.column)
    if rule.allowed is not None:
        return c.isin(*rule.allowed)
    if rule.strictly_above is not None:
        return c > F.lit(rule.strictly_above)
    if rule.low is not None and rule.high is not None:
        return c.between(rule.low, rule.high)
    if rule.low is not None:
        return c >= F.lit(rule.low)
    return c <= F.lit(rule.high)


def passes_all_rules(rules=VALUE_RULES, columns: dict | None = None) -> Column:
    return reduce(lambda a, b: a & b, [rule_passes(r, columns) for r in rules])


def failed_rules(rules=VALUE_RULES, columns: dict | None = None) -> Column:
    """Names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(~rule_passes(r, columns), F.lit(r.column)) for r in rules]))


def apply_rules(rows: DataFrame, rules=VALUE_RULES) -> DataFrame:
    """Keep rows passing every value rule (bounds inclusive)."""
    return rows.filter(passes_all_rules(rules))


def deduplicated_loans(bronze: DataFrame, categories=None) -> DataFrame:
    """Parsed, complete rows reduced to one survivor per loan id, before the rules."""
    return latest_per_loan(parse_loans(bronze, categories), eligible=complete())


def clean_loans(bronze: DataFrame, at: Column | None = None, categories=None) -> DataFrame:
    """The silver table: parse, trim, drop incomplete rows, deduplicate, apply
    the rules (in that order; a failing survivor is not replaced), stamp
    ``processed_timestamp``.

    ``categories`` narrows the category columns carried through the shuffle
    to those a caller needs (all when None).  The survivor depends only on
    the survivor order, so the rows kept are the same either way.
    """
    kept = apply_rules(deduplicated_loans(bronze, categories))
    stamp = at if at is not None else F.current_timestamp()
    out = kept.withColumn("processed_timestamp", stamp)
    return out.select(*[c for c in SILVER_FIELDS if c in out.columns])


def _mark(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add ``_marked``: whether the row's ``_file`` and ``_place`` are among those of ``chosen``.

    The chosen places are packed into one bit a row, 64 to a number and 64 numbers to a
    block of 4096 rows.  The blocks are broadcast, about 0.3 bytes for each row.
    """
    words = chosen.groupBy("_file", F.expr("_place div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_bits"))
    blocks = words.groupBy("_file", F.expr("_word div 64").alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    held = F.expr("getbit(try_element_at(_words, _place div 64), int(_place % 64)) = 1")
    return rows.withColumn("_block", F.expr("_place div 4096")).join(
        F.broadcast(blocks), ["_file", "_block"], "left").withColumn("_marked", F.coalesce(held, F.lit(False)))


def rejected_rows(bronze: DataFrame, group: tuple = (), in_files: bool = False) -> DataFrame:
    """Every bronze row that does not become a silver row, with the first reason.

    ``unparsable_numeric`` (detail: raw headers that did not parse),
    ``duplicate_id`` (not its id's survivor, or a second copy of it), or
    ``rule_failed`` (detail: the rules broken).  Bronze rows = silver rows +
    rejected rows.  With ``group`` columns, each of their values is cleaned as its own batch.

    Rows are numbered, so that identical copies of a line can be told apart: each id's
    survivor is one numbered row, found with a map-side combined ``max``.  The lines themselves
    are not shuffled; each looks itself up among the survivors' bits.  With ``in_files``, bronze
    must be Parquet files read row for row, and a row's number is its file and its place there;
    other rows are numbered as they come and stored once, so that their numbers last.
    """
    raw_cols = [*RAW_FIELDS, *LINEAGE_FIELDS, *group]
    if in_files:
        lines = bronze.select(
            *raw_cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    else:
        lines = materialize(bronze.select(*raw_cols, F.monotonically_increasing_id().alias("_place")))
        lines = lines.withColumn("_file", F.lit(""))
    parsed = lines.select(
        "*", *[parse_typed(F.col(r), RAW_NUMERIC_TYPES[r]).alias(f"_p_{r}") for r in RAW_NUMERIC_FIELDS]
    ).withColumn("_complete", complete([f"_p_{r}" for r in RAW_NUMERIC_FIELDS]))
    survivors = (
        parsed.groupBy(*group, "LoanID")
        .agg(F.max(F.when(F.col("_complete"), F.struct(*SURVIVOR_ORDER, "_file", "_place"))).alias("_best"))
        .filter(F.col("_best").isNotNull())
        .select("_best._file", "_best._place")
    )
    typed = {CANONICAL_NAMES[r]: F.col(f"_p_{r}") for r in RAW_NUMERIC_FIELDS}
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_p_{r}").isNull(), F.lit(r)) for r in RAW_NUMERIC_FIELDS])
    )
    incomplete, duplicate = ~F.col("_complete"), ~F.col("_marked")
    reason = F.when(incomplete, "unparsable_numeric").when(duplicate, "duplicate_id").otherwise("rule_failed")
    detail = (
        F.when(incomplete, missing)
        .when(duplicate, F.array().cast("array<string>"))
        .otherwise(failed_rules(columns=typed))
    )
    return (
        _mark(parsed, survivors)
        .filter(incomplete | duplicate | ~passes_all_rules(columns=typed))
        .select(*raw_cols, reason.alias("reason"), detail.alias("detail"))
    )


def rule_failure_counts(checked: DataFrame, rules=VALUE_RULES) -> DataFrame:
    """Per rule, how many checked rows break it; always one row per rule."""
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.coalesce(F.sum(F.when(~rule_passes(r), 1).otherwise(0)), F.lit(0)).cast("bigint").alias(f"f{i}")
        for i, r in enumerate(rules)
    ]
    totals = checked.agg(*aggs)
    stacked = ", ".join(f"'{r.column}', {i + 1}, f{i}" for i, r in enumerate(rules))
    return totals.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, rule_order, failed)", "checked").select(
        "rule", F.col("rule_order").cast("int"), F.col("failed").cast("bigint"), F.col("checked").cast("bigint")
    )
