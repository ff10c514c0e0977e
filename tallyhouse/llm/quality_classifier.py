"""Compression-based document quality classifier.

One zstandard dictionary is trained on good examples and another on bad ones. The *difference*
feature is a text's compressed size with the bad dictionary minus its size with the good one, per
input byte. A logistic model maps this to the probability of good quality. The model also uses the
compression ratio, because highly repetitive text compresses well with either dictionary and so
has a difference near zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.texts import (
    as_bytes,
    doc_id,
    select_id_and_text,
    make_text_udf,
    sanitize_text,
)
from tallyhouse.llm.training import Calibration, sample_labels

# Compress in independent windows, or a long text would match itself instead of the dictionary.
WINDOW_BYTES = 512
COMPRESSION_LEVEL = 3
# Dictionary training parameters: segment size (k) and the match size used to select segments (d).
SEGMENT_BYTES, MATCH_BYTES = 200, 8
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries for the good and bad classes."""

    good: bytes
    bad: bytes

    @classmethod
    def build(
        cls, texts: np.ndarray, labels: np.ndarray, max_bytes: int
    ) -> "Dictionaries":
        """Train both dictionaries at a size the smaller class can fill, to avoid size bias."""
        good, bad = (
            [
                window
                for text in texts[labels == label]
                for window in _split_windows(text)
            ]
            for label in (1, 0)
        )
        size = min(max_bytes, sum(map(len, good)) // 2, sum(map(len, bad)) // 2)
        return cls(_train_dictionary(good, size), _train_dictionary(bad, size))

    def measure(self, texts: Iterable[bytes]) -> list[tuple[float, float]]:
        """Return each text's size difference and mean compression ratio, or zeros if empty."""
        compressors = [_build_compressor(self.good), _build_compressor(self.bad)]
        features = []
        for text in texts:
            windows, size = _split_windows(text), max(len(text), 1)
            good, bad = (
                sum(map(len, map(comp.compress, windows))) for comp in compressors
            )
            features.append(((bad - good) / size, min((bad + good) / (2 * size), 1.0)))
        return features


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores texts in one pass, without a shuffle."""

    dictionaries: Dictionaries
    calibration: Calibration

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` from 0 (bad) to 1 (good), and size ``difference`` per row.

        Null and empty texts score 0, and long texts are not truncated. Duplicate rows get the same
        score, null IDs are preserved and other columns are ignored. Empty input produces empty
        output.
        """

        def compute_features(texts: pa.Array) -> list[tuple[float, float]]:
            return self.dictionaries.measure(as_bytes(texts))

        features = make_text_udf(
            compute_features, "struct<difference: double, ratio: double>"
        )(sanitize_text())
        difference = col("sizes.difference")
        ratio = col("sizes.ratio")
        score = when(
            ratio > 0, self.calibration.probability(difference, ratio)
        ).otherwise(0.0)
        features_df = docs.select(doc_id(), features.alias("sizes"))
        return features_df.select("doc_id", score.alias("score"), difference)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_000,
    example_characters: int = 4_096,
    dictionary_bytes: int = 64 * 2**10,
) -> CompressionClassifier:
    """Train a classifier on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Calibration uses out-of-fold features, and examples are deduplicated. If only one class is
    labelled, scores are biased towards that class; with no labels, they are 0.5.

    Args:
        max_examples: Maximum number of labelled documents to train on.
        example_characters: Maximum characters used per document, from a deterministic offset.
            Training holds at most ``max_examples * example_characters`` characters in memory.
        dictionary_bytes: Maximum size of each dictionary.
    """
    max_offset = greatest(length("text") - example_characters, lit(0))
    start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    examples = (
        select_id_and_text(docs)
        .join(broadcast(sample_labels(labels, "quality", max_examples)), "doc_id")
        .select(substring("text", start, example_characters).alias("text"), "label")
        .filter("text != ''")
        .distinct()
        .orderBy(xxhash64("text"), "label")
        .take(max_examples)
    )
    texts = np.array([example.text.encode() for example in examples], object)
    classes = np.array([example.label for example in examples], int)

    features = np.zeros((len(texts), 2))
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in np.unique(folds):
        is_holdout = folds == fold
        fold_dicts = Dictionaries.build(
            texts[~is_holdout], classes[~is_holdout], dictionary_bytes
        )
        features[is_holdout] = fold_dicts.measure(texts[is_holdout])
    return CompressionClassifier(
        Dictionaries.build(texts, classes, dictionary_bytes),
        Calibration.fit(features, classes),
    )


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + WINDOW_BYTES]
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    try:
        options = {"k": SEGMENT_BYTES, "d": MATCH_BYTES, "level": COMPRESSION_LEVEL}
        return zstandard.train_dictionary(size, samples, **options).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return b"".join(samples)[: 2 * size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
