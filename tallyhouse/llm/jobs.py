"""Jobs that run each corpus operator over its full input table with production settings.

Every job takes ``(spark, source)``, where ``source`` is a directory with ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and returns a report. Large values, such as cleaned texts
and token ids, are reported as digests; the operators themselves return the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from tallyhouse.llm.dedup.chunks import find_exact_duplicates
from tallyhouse.llm.dedup.lines import dedup_lines
from tallyhouse.llm.jaccard.join import find_near_duplicate_groups
from tallyhouse.llm.mixing import Recipe, plan_mix
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality_classifier import train_quality_classifier
from tallyhouse.llm.quality_rules import score_by_rules
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_ids import tokenize_to_pieces
from tallyhouse.llm.toxicity import ToxicityModel, train_toxicity
from tallyhouse.llm.web.wrappers import extract_main_text

# Holdout splits, excluded from classifier training and used for evaluation: (n_folds, fold).
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (5, 0), (4, 2)
TOXIC_FROM, GOOD_FROM = 0.5, 0.7
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


DEFAULT_MIX_CONFIG = Recipe(weights=(1, 2, 3), share=1, max_repeats=3)


def build_toxicity_model(docs: DataFrame, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, source, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out(*TOXICITY_HOLDOUT)))


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces for sequence packing, adding an ``ids_crc32`` checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_to_pieces(
        docs, tokenizer_path, max_length=SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, and list its toxic passages."""
    docs = read_table(spark, source, "documents")
    scored = build_toxicity_model(docs, source).assess(docs)
    return scored.select(*_prediction_columns(TOXICITY_HOLDOUT, TOXIC_FROM), "passages")


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines removed from each document by cross-document line deduplication."""
    cleaned = dedup_lines(
        read_table(spark, source, "documents"), min_length=20, min_docs=3
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality with a compression-based classifier."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").filter(~is_held_out(*QUALITY_HOLDOUT))
    scored = train_quality_classifier(docs, labels).assess(docs)
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT, GOOD_FROM), "difference")


def sequence_packing(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all document pieces into training sequences, aiming for the fewest sequences."""
    pieces = build_checksummed_pieces(
        read_table(spark, source, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Find documents with identical text, and keep the largest id in each group."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, source, "documents"), carry=[digest])


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents as kept if they pass the base filter and the rule-based quality threshold."""
    scored, _ = score_by_rules(read_table(spark, source, "documents"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        col("quality").alias("posterior"),
    )


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), similarity=0.75, width=5
    )


def token_counts(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context length."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, source, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to a source-weighted data mix."""
    plan = plan_mix(read_table(spark, source, "documents"), DEFAULT_MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        quality_scores,
        rule_verdicts,
        exact_dedup,
        line_dedup,
        jaccard_groups,
        token_counts,
        source_mix,
        sequence_packing,
        page_texts,
    )
}


def _prediction_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        is_held_out(*holdout).alias("held_out"),
        col("score"),
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
