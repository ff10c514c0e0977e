"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
consumes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.llm import jobs
from tallyhouse.llm.dedup.lines import drop_repeated_lines
from tallyhouse.llm.jaccard.join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.workspace import temporary_results, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Empty documents are kept."""
    return jobs.build_toxicity_model(docs, sf_dir).drop_toxic(docs, jobs.TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in at least three documents and recompute ``n_chars``.

    Each such line is kept only in the document with the largest id. No rows are dropped, even if
    their text becomes empty. Null text stays null.
    """
    deduped_df = drop_repeated_lines(docs, min_length=20, min_docs=3)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Texts with no words are kept."""
    return drop_near_duplicates(docs, similarity=0.75, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its weight.

    Upsampled documents keep their ids. Texts with no words add nothing to the mix and are dropped.
    """
    return mix_documents(docs, jobs.DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of token ``ids``, with its ``sequence_id`` and ``offset``.

    Each copy of a repeated document is packed independently. Empty text yields only the end token.
    """
    return pack_pieces(
        jobs.build_checksummed_pieces(docs), capacity=jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with workspace(spark, "pipeline") as ws:
        for _, stage in cleaning_stages:
            with temporary_results(spark):
                docs = ws.store(stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result does not depend on this workspace.
        return packing_stage(spark, docs, sf_dir)
