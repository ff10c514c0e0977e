"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and candidate bucket generation.

Sets are grouped into bands by size. Within a band, the Jaccard threshold bounds the size of the
symmetric difference between two similar sets. The shingle domain is split into parts, and each
part into three cells. Each pair of cells in a part yields a signature: a hash of the set's shingles
in those cells. The number of parts exceeds half the bound, so similar sets differ by at most one
shingle in some part, and share the signature that excludes that shingle's cell.

One differing shingle changes only two signatures, so a similar set shares at least one of *any*
``2 * bound + 1`` signatures of a set. Each set therefore keeps only that many, rarest first (prefix
filtering). This avoids the hot buckets of common phrases and empty cells without missing any pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, xxhash64

from tallyhouse.llm.jaccard.shingles import HASH_MULTIPLIER
from tallyhouse.llm.texts import map_slices
from tallyhouse.llm.workspace import Workspace

CELLS = 3
SUBSETS = np.array(list(combinations(range(CELLS), CELLS - 1)))
MAX_CHANGED_SIGNATURES_PER_DIFF = CELLS - 1
# Parts beyond the minimum (half the bound) yield surplus signatures, especially for small sets.
PARTS_PER_DIFFERENCE, EXTRA_PARTS = 7 / 8, 8
SIGNATURE_SCHEMA = (
    "set_id long, size long, reach long, band long, spare long, signature long"
)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold ``numerator / denominator``, with bounds in exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in (0, 1], accurate to four decimal places."""
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def is_met(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the threshold."""
        return self.denominator * overlap >= self.numerator * union

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference size for two similar sets of these sizes."""
        distance_numerator = self.denominator - self.numerator
        return (
            (size + other_size)
            * distance_numerator
            // (self.denominator + self.numerator)
        )

    def reach(self, size: int, n_exclusive: int) -> int:
        """Return the size of the largest set that could match the given set, or 0 if none can."""
        n_shared = size - n_exclusive
        if not self.is_met(n_shared, size):
            return 0
        return n_shared * (self.denominator + self.numerator) // self.numerator - size


def generate_signatures(
    shingles: np.ndarray, max_match_size: int, threshold: Threshold
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the band, surplus signature count and all signatures for each of a set's bands.

    Band b covers sizes in ``(2**(b - 1), 2**b]``. A pair is matched in the band of its larger set,
    so a set also emits signatures for the bands above its own, up to ``max_match_size``.
    """
    size = len(shingles)
    for band in range(
        (size - 1).bit_length(), (max(size, max_match_size) - 1).bit_length() + 1
    ):
        band_max = 2**band
        n_parts = (
            int(PARTS_PER_DIFFERENCE * threshold.max_difference(band_max, band_max))
            + EXTRA_PARTS
        )
        cells = np.zeros(n_parts * CELLS, np.uint64)
        np.add.at(cells, (shingles % np.uint64(len(cells))).view(np.int64), shingles)
        subset_hashes = cells.reshape(n_parts, CELLS)[:, SUBSETS].sum(axis=2).ravel()

        n_required = (
            MAX_CHANGED_SIGNATURES_PER_DIFF
            * threshold.max_difference(size, min(band_max, max_match_size))
            + 1
        )
        # Empty-cell signatures rank last, in index order, and are emitted only to fill a shortfall.
        is_empty = subset_hashes == 0
        n_missing = n_required - np.count_nonzero(subset_hashes)
        indices = np.flatnonzero(~is_empty | (np.cumsum(is_empty) <= n_missing))
        salts = (indices + (band << 48)).view(np.uint64) * HASH_MULTIPLIER
        yield band, len(indices) - n_required, (subset_hashes[indices] + salts).view(
            np.int64
        )


def build_candidate_buckets(
    sets: DataFrame, threshold: Threshold, ws: Workspace
) -> DataFrame:
    """Bucket ``sets`` (``set_id``, ``reach``, ``shingles``) so that similar sets share a bucket.

    Returns ``bucket``, ``set_id``, ``size``, ``reach`` and ``margin``, the number of the set's
    retained signatures that are at least as frequent as the bucket's. Signatures shared by exactly
    the same sets collapse into one bucket, so a near-duplicate pair yields two rows, not hundreds.
    """

    def compute_batch_signatures(batch: pa.RecordBatch) -> list[np.ndarray]:
        metadata, signature_arrays = [], []
        for set_id, max_match_size, packed in zip(*batch.to_pydict().values()):
            shingles = np.frombuffer(packed, np.uint64)
            for band, n_surplus, signatures in generate_signatures(
                shingles, max_match_size, threshold
            ):
                metadata.append(
                    (set_id, len(shingles), max_match_size, band, n_surplus)
                )
                signature_arrays.append(signatures)
        counts = list(map(len, signature_arrays))
        return [
            *(np.repeat(column, counts) for column in zip(*metadata)),
            np.concatenate(signature_arrays),
        ]

    packed_sets = sets.select("set_id", "reach", "shingles")
    signatures = map_slices(
        packed_sets, compute_batch_signatures, SIGNATURE_SCHEMA, sized_by="shingles"
    )
    membership_hash = bit_xor(xxhash64("set_id", "band")).alias("bucket")
    shared_signatures = ws.summarize(
        signatures, ["signature"], membership_hash, having="n_rows > 1"
    )

    most_frequent_first = Window.partitionBy("set_id", "band").orderBy(
        desc("n_rows"), "bucket"
    )
    return ws.store(
        shared_signatures.attach(signatures, spread_by="set_id")
        .groupBy("set_id", "size", "reach", "band", "spare", "n_rows", "bucket")
        .count()
        .withColumn("margin", F.sum("count").over(most_frequent_first) - col("spare"))
        .filter("margin > 0")
        .select("bucket", "set_id", "size", "reach", "margin")
    )
