"""Jaccard similarity self-join on word shingle sets, with no false negatives.

1. Documents with identical sets are deduplicated into one *equivalence class*.
2. Sets with too many exclusive shingles (found in no other text) cannot match and are pruned.
3. The remaining sets get PartEnum signatures and are bucketed by shared signature.
4. Candidates in each bucket are verified exactly, using the 64-bit hashes of their shingles.

Grouping needs far fewer comparisons than listing all pairs. Each set is first compared with the
*leaders* of its rarest buckets, which connects a cluster of near duplicates in linear time. A
second pass searches only the buckets that still span multiple components, and probes only with
sets outside the leader's component.

A text with no words matches nothing, including other such texts. The join is efficient for
thresholds of about 0.6 and above; lower thresholds are still exact but produce large buckets.
"""

from dataclasses import dataclass, replace

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard.shingles import count_exclusive_shingles, hash_shingles
from tallyhouse.llm.jaccard.signatures import Threshold, build_candidate_buckets
from tallyhouse.llm.jaccard.tiles import find_similarity_edges
from tallyhouse.llm.texts import (
    as_bytes,
    doc_id,
    select_id_and_text,
    map_slices,
    sanitize_text,
)
from tallyhouse.llm.workspace import (
    KeyedTable,
    Workspace,
    find_hot_document_keys,
    persist_result,
    workspace,
)

# Maximum leaders compared with each set in the first pass. The second pass finds any missed edges.
LEADERS_PER_SET = 2


@dataclass(frozen=True)
class SimilarPairs:
    """The full similarity join result, without expanding identical sets into pairs.

    Attributes:
        members: each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the
            same shingle set. A row with no words forms its own class.
        links: ``left_id < right_id`` for each pair of similar classes, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _Corpus:
    """A shingled corpus with one row per document and one class per distinct shingle set."""

    documents: DataFrame
    classes: KeyedTable

    @property
    def candidates(self) -> DataFrame:
        """The distinct sets that may be similar to another set."""
        return self.classes.table.filter("reach > 0")

    def label(self, labels: DataFrame, name: str) -> DataFrame:
        """Join ``labels`` to the documents on ``set_key``.

        For a document with no words, the ``name`` column is set to its own id instead.
        """
        labelled = replace(self.classes, table=labels).attach_stored(
            self.documents, "doc_id"
        )
        label = when(col("n_shingles") > 0, col(name)).otherwise(col("doc_id"))
        return labelled.withColumn(name, label).drop("set_key")


def find_similar_pairs(
    docs: DataFrame, *, similarity: float = 0.75, width: int = 5
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets that meet the Jaccard ``similarity`` threshold.

    A cluster of n near duplicates can have n * (n - 1) / 2 edges. If you only need group
    membership, use :func:`find_near_duplicate_groups`.
    """
    threshold = Threshold.of(similarity)
    with workspace(docs.sparkSession, "jaccard") as ws:
        corpus = _read_corpus(docs, threshold, width, ws)
        sets = corpus.candidates
        entries = build_candidate_buckets(sets, threshold, ws).withColumn(
            "label", col("set_id")
        )
        edges = find_similarity_edges(
            entries, entries, sets, threshold, ws, spanning=False
        ).distinct()
        for side in ("left", "right"):
            edges = edges.join(
                sets.select("set_id", "first_id").toDF(side, f"{side}_id"), side
            )
        endpoints = sort_array(array("left_id", "right_id"))
        edges = edges.select(
            endpoints[0].alias("left_id"),
            endpoints[1].alias("right_id"),
            (col("overlap") / col("union")).alias("similarity"),
        )
        class_ids = corpus.classes.table.select(
            "set_key", col("first_id").alias("class_id")
        )
        members = corpus.label(class_ids, "class_id").drop("text_hash")
        return SimilarPairs(
            persist_result(members, "classes"), persist_result(edges, "links")
        )


def find_near_duplicate_groups(
    docs: DataFrame, *, similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Group near duplicates, returning each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.
    Rows are matched on text alone, so duplicate rows share a group, while rows with the same id
    may not. A null id is used only if the group has no other id. A null text or one with no words
    has no shingles and keeps its own id. Long texts are not truncated, other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_components(docs, Threshold.of(similarity), width).drop(
        "text_hash", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, *, similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per near-duplicate group.

    Rows with no words count as duplicates only if both id and text match.
    """
    groups = _assign_components(docs, Threshold.of(similarity), width)
    blank_text_hash = when(col("n_shingles") == 0, col("text_hash"))
    representatives = (
        groups.filter("doc_id <=> component_id")
        .groupBy(col("doc_id").alias("keeper"), "root", blank_text_hash)
        .agg(F.min("text_hash").alias("keeper_hash"))
    )
    rows = docs.select(
        struct("*").alias("row"), doc_id(), xxhash64(sanitize_text()).alias("text_hash")
    )
    # Deduplicate hot keys map-side so their rows are not all shuffled to a single task.
    hot_keys = find_hot_document_keys(rows)
    deduped_hot_rows = rows.filter(hot_keys.is_hot()).dropDuplicates(hot_keys.columns)
    rows = rows.filter(~hot_keys.is_hot()).union(deduped_hot_rows)
    # A single non-null key lets the join and the deduplication window share a shuffle.
    rows = rows.select("row", _row_key("doc_id", "text_hash"))
    keys_to_keep = representatives.select(_row_key("keeper", "keeper_hash"))
    dedup_window = Window.partitionBy("row_key").orderBy(lit(0))
    return (
        rows.join(keys_to_keep.hint("shuffle_hash"), "row_key", "left_semi")
        .withColumn("turn", row_number().over(dedup_window))
        .filter("turn = 1")
        .select("row.*")
    )


def _row_key(id_column: str, hash_column: str) -> Column:
    return concat_ws(":", id_column, hash_column).alias("row_key")


def _read_corpus(
    docs: DataFrame, threshold: Threshold, width: int, ws: Workspace
) -> _Corpus:
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    text_stats = ws.summarize(
        texts, ["text_hash"], F.sum(octet_length("text")).alias("n_bytes")
    )
    text_bytes = text_stats.table.agg(F.sum("n_bytes")).first()[0] or 0
    counts = ws.store(count_exclusive_shingles(texts, width, text_bytes, ws))
    exclusive_counts = replace(text_stats, table=counts)

    def shingle_batch(rows: pa.RecordBatch) -> tuple:
        records, seen = [], set()
        for text, n_exclusive in zip(
            as_bytes(rows["text"]), rows["n_private"].to_pylist()
        ):
            shingles = hash_shingles(text, width)
            set_key = xxhash.xxh3_128_digest(shingles)
            max_match_size = threshold.reach(len(shingles), n_exclusive or 0)
            packed = (
                shingles.tobytes() if max_match_size and set_key not in seen else None
            )
            records.append((len(shingles), set_key, max_match_size, packed))
            seen.add(set_key)
        return rows["doc_id"], rows["text_hash"], *zip(*records)

    shingled = map_slices(
        exclusive_counts.attach_stored(texts, "doc_id", "left"),
        shingle_batch,
        "doc_id long, text_hash long, n_shingles long, set_key binary, reach long, shingles binary",
    )
    # Materialize the generated row ids before using them, so a task retry cannot change them.
    documents = ws.store(shingled.withColumn("row_no", monotonically_increasing_id()))
    classes = ws.summarize(
        documents,
        ["set_key"],
        F.min("row_no").alias("set_id"),
        F.min("doc_id").alias("first_id"),
        F.max("reach").alias("reach"),
        any_value("shingles", True).alias("shingles"),
    )
    return _Corpus(
        documents.select("doc_id", "text_hash", "n_shingles", "set_key"), classes
    )


def _assign_components(docs: DataFrame, threshold: Threshold, width: int) -> DataFrame:
    """Assign each row a ``component_id``, plus a ``root`` to distinguish groups if ids repeat."""
    with workspace(docs.sparkSession, "jaccard") as ws:
        corpus = _read_corpus(docs, threshold, width, ws)
        sets = corpus.candidates
        entries = build_candidate_buckets(sets, threshold, ws)

        def find_spanning_edges(probes: DataFrame, members: DataFrame) -> DataFrame:
            edges = find_similarity_edges(
                probes, members, sets, threshold, ws, spanning=True
            )
            return ws.store(edges.select("left", "right"))

        roots = connected_components(
            find_spanning_edges(*_build_leader_buckets(entries, ws)), ws
        )
        missed_edges = find_spanning_edges(
            *_build_cross_component_buckets(_with_root(entries, roots), ws)
        )
        roots = connected_components(roots.union(missed_edges), ws)

        classes = _with_root(
            corpus.classes.table.select("set_key", "set_id", "first_id"), roots
        )
        components = ws.summarize(
            classes, ["root"], F.min("first_id").alias("component_id")
        )
        labels = components.attach(classes, "set_id").select(
            "set_key", "root", "component_id"
        )
        return persist_result(corpus.label(labels, "component_id"), "groups")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _build_leader_buckets(
    entries: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Build one bucket per leader, containing the sets to compare with it.

    A bucket's leader is the set with the largest margin in that bucket. It has the fewest
    signatures rarer than the bucket's, so it is the most likely original of the other sets.
    """
    leader = F.max(struct("margin", "set_id", "size")).alias("leader")
    buckets = ws.summarize(entries, ["bucket"], leader, having="n_rows > 1")
    rarest_first = Window.partitionBy("set_id").orderBy(desc("margin"), "bucket")
    followers = ws.store(
        buckets.attach(entries, spread_by="set_id")
        .filter("set_id != leader.set_id")
        .groupBy("set_id", "size", col("leader.set_id").alias("bucket"))
        .agg(F.max("margin").alias("margin"), F.max("leader.size").alias("leader_size"))
        .withColumn("choice", row_number().over(rarest_first))
        .filter(col("choice") <= LEADERS_PER_SET)
    )
    leaders = followers.selectExpr(
        "bucket", "bucket AS set_id", "leader_size AS size"
    ).distinct()
    initial_label = col("set_id")
    return leaders.withColumn("label", initial_label), followers.withColumn(
        "label", initial_label
    )


def _build_cross_component_buckets(
    entries: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return ``(probes, members)`` for the buckets that span multiple components.

    Probes are the sets outside the leader's component; members are all sets in the bucket.
    A cluster appears in hundreds of buckets with nearly identical members. Buckets with the same
    leader are merged, so a set's shingles are shuffled to the merged bucket only once.
    """
    mixed_buckets = ws.summarize(
        entries,
        ["bucket"],
        F.max(struct("margin", "set_id", "root")).alias("leader"),
        F.min("size").alias("smallest"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
        having="is_mixed",
    )
    members = ws.store(
        mixed_buckets.attach(entries, spread_by="set_id")
        .filter("reach >= smallest")
        .selectExpr(
            "leader.set_id AS bucket",
            "set_id",
            "size",
            "root AS label",
            "root != leader.root AS is_outsider",
        )
        .distinct()
    )
    return members.filter("is_outsider"), members
