"""Ready-to-run corpus jobs over the tables of one folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import language, lines, mixing, packing, passages, personal, quality, search, simhash, vectors, whitening

#: A document of at least this score counts as good.
GOOD_SCORE = 0.3
#: Tokens of a training sequence, and the id that ends a document.
SEQUENCE_TOKENS, END_ID = 2048, 1
#: Unlike documents that make a line they share boilerplate.
BOILERPLATE_DOCS = 3


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, max_bits=2)


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the word-level BPE tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies among packed sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packing.pack_sequences(docs, word_tokenizer(), SEQUENCE_TOKENS, END_ID).drop("ids")


def id_bucket(buckets: int) -> Column:
    """A stable bucket of a document's id, for held-out splits; null for null ids."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(5) == 0, F.lit(False))
    score = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return quality.score_documents(docs, score).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_bucket(4) == 2, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), F.col("closest").alias("lang_pred"), "score", "lang"
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines whose template recurs in three or more unlike texts."""
    return lines.drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"), BOILERPLATE_DOCS)


#: Shares of all words that the languages, and toxic texts of any language, have in a training mix.
DOMAIN_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.105, "toxic": 0.005}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or its language."""
    domain = F.when(F.col("toxic") == 1, "toxic").otherwise(F.col("lang"))
    return docs.select("doc_id", "lang").join(labels, "doc_id").select("doc_id", domain.alias("domain"))


def mix_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents sampled to :data:`DOMAIN_TARGETS`, English ones used about once."""
    return mixing.mix_to_targets(docs, labelled_domains(docs, labels), DOMAIN_TARGETS, once="en")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to the target share of each domain."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return mix_domains(docs, labels)


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), min_cosine=0.9)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return passages.remove_repeated_passages(docs, length=100).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Components that whitened embeddings keep, and the grid that their entries are put on: steps per unit, and an offset.
COMPONENTS, GRID_STEPS, GRID_OFFSET = 8, 1024, 100_000


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding on the 8 leading principal components, scaled to unit variance, one row per component.

    Entries are put on a grid of whole numbers first, so that sums are exact.
    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, NULL where that does not fit; ``identity_error`` says how far the
    covariance of the result is from the identity.
    """
    grid = F.transform("embedding", lambda c: (F.floor(c.cast("double") * GRID_STEPS) + GRID_OFFSET).cast("long"))
    rows = whitening.usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).select("vec_id", grid.alias("x"))
    fit = whitening.fit_whitening(rows, COMPONENTS, "x")
    if fit is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    whitened = whitening.whiten(rows, fit, "x")
    count = len(fit.variances)
    error = whitening.identity_error(whitened, count)
    n = F.lit(fit.rows).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fit.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers.

    Counts and ``base_sha256`` cover the spans that fixed patterns find; ``spans`` adds those of the trained model.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.fit_segments(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.by_pattern)
    counts = [counted(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search.search(docs, items, count=10)
