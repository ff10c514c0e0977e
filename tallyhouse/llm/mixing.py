"""Mix data sources to target weights using Sainte-Lague apportionment.

The mix consists of blocks with equal word counts. Blocks are allocated to sources by weight, then
to each source's shards by size, so every shard has a precomputed quota and can be sampled
independently. Each shard sorts its documents in a seeded order and fills its quota from the
start, wrapping around if it has too few words.

When there are many sources, quotas are computed on the executors with the same exact arithmetic.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from numbers import Real
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.texts import as_bytes, doc_id, make_text_udf, sanitize_text
from tallyhouse.llm.workspace import (
    KeyedTable,
    Workspace,
    find_hot_keys,
    persist_result,
    workspace,
)
from tallyhouse.operators.joins import SkewedKey, with_row_hash

Source = str | None

# The plan has one row per shard. Up to this many sources, it is built on the driver and broadcast.
MAX_SOURCES_IN_MEMORY = 100_000
MAX_FULL_SHARDS = 100_000
MIN_SHARD_WORDS = 100_000
# Blocks are sized so that the smallest target gets at least this many, to limit rounding error.
MIN_BLOCKS_PER_SOURCE = 1000
# Shard size is bounded, so this join key has no hot values.
SHARD_KEY = SkewedKey(["source_no", "shard"], hot={})


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing data sources.

    Attributes:
        weights: A mapping from source to weight, where ``None`` is the null source and omitted
            sources get zero weight; a sequence of weights assigned cyclically to the sources in
            code point order, nulls last; or a function that builds the mapping from the list of
            sources in that order, in which case the list must fit in driver memory.
        share: Size of the mix, as a multiple of the total input word count.
        max_repeats: Maximum number of times a word can be sampled. If this leaves a source short
            of its share, the shortfall is redistributed to the other sources by weight.
        block_words: Maximum block size in words.
        seed: Sampling seed. The same input and seed produce the same mix.
    """

    weights: (
        Mapping[Source, Real]
        | Sequence[Real]
        | Callable[[Sequence[Source]], Mapping[Source, Real]]
    )
    share: Real = 1
    max_repeats: int = 3
    block_words: int = 2048
    seed: int = 0


def allocate_capped_shares(
    weights: Sequence[Real], total: Real, caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights, total = [Fraction(weight) for weight in weights], Fraction(total)
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = (party for party, weight in enumerate(weights) if weight)
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            total * weights[party] / remaining_weight, Fraction(caps[party])
        )
        total = total - shares[party]
        remaining_weight = remaining_weight - weights[party]
    return shares


def allocate_sainte_lague(
    votes: Sequence[Real], seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party below its cap with the highest Sainte-Lague quotient.

    The quotient is ``votes / (2 * allocated + 1)``, and ties go to the lowest index. Seats are left
    unallocated if no party is eligible.
    """
    # Rounding the shares for a slightly smaller seat count matches sequential allocation, and
    # leaves at most one seat per party to be assigned by quotient.
    initial_seats = max(seats - Fraction(len(votes), 2), 0)
    shares = allocate_capped_shares(votes, initial_seats, caps)
    allocated = [math.floor(share + Fraction(1, 2)) for share in shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, count in enumerate(votes) if count)
    remaining = seats - sum(allocated)
    while remaining and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < caps[party]:
            allocated[party], remaining = allocated[party] + 1, remaining - 1
            heapq.heappush(heap, make_heap_entry(party))
    return allocated


class Party(NamedTuple):
    """A participant in an apportionment, with ``number`` as the tie-breaker."""

    number: int
    weight: Fraction
    cap: int

    def share(self, level: Fraction) -> Fraction:
        """Return the capped share when each unit of weight is allocated ``level``."""
        return min(level * self.weight, Fraction(self.cap))

    def seats(self, level: Fraction) -> int:
        """Return the share at ``level``, rounded to the nearest whole seat."""
        return math.floor(self.share(level) + Fraction(1, 2))


def compute_share_level(parties: RDD, total: Real) -> Fraction:
    """Find the level at which :meth:`Party.share` matches :func:`allocate_capped_shares`."""

    def compute_totals(level: Fraction) -> tuple:
        contributions = parties.map(
            lambda party: (
                (party.cap, 0)
                if party.cap <= level * party.weight
                else (0, party.weight)
            )
        )
        return contributions.fold((0, 0), lambda acc, x: tuple(map(add, acc, x)))

    level = Fraction(0)
    while True:
        capped_total, uncapped_weight = compute_totals(level)
        if not uncapped_weight or capped_total + level * uncapped_weight >= total:
            return level
        level = (Fraction(total) - capped_total) / uncapped_weight


def allocate_sainte_lague_distributed(parties: RDD, seats: int) -> RDD:
    """Return ``(number, seats)`` for each :class:`Party`, as in :func:`allocate_sainte_lague`."""
    # Only the seats between a slightly smaller and a slightly larger allocation need ranking.
    margin = Fraction(parties.count(), 2)
    low, high = (
        compute_share_level(parties, total)
        for total in (seats - margin, seats + margin)
    )
    base_seats = parties.map(lambda party: (party.number, party.seats(low)))
    remaining = seats - base_seats.values().sum()
    candidates = parties.flatMap(
        lambda party: (
            ((2 * allocated + 1) / party.weight, party.number)
            for allocated in range(party.seats(low), party.seats(high))
        )
    )
    ranked = candidates.sortBy(lambda candidate: candidate).values().zipWithIndex()
    return base_seats.union(
        ranked.mapValues(lambda rank: int(rank < remaining))
    ).reduceByKey(add)


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Compute how much to sample from each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, the source's ``target``, ``taken`` (words sampled, including repeats) and
    ``copies`` (``taken`` rounded to whole copies). Only the document at the end of a shard's last
    block is partially sampled.

    Texts that are null or have no words are never sampled. A null source is treated as a regular
    source. Duplicate rows count as separate documents, null IDs are preserved and other columns
    are ignored. Empty input produces empty output.
    """
    sized_df = persist_result(
        _add_size_and_sample_key(docs, config.seed), "word-counts"
    )
    return _sample_blocks(sized_df, *_apportion(sized_df, config)).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "copies"
    )


def mix_documents(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times (see :func:`plan_mix`)."""
    sized_df = _add_size_and_sample_key(docs, config.seed, struct("*").alias("row"))
    with workspace(docs.sparkSession, "word-counts") as ws:
        allocation = _apportion(ws.store(sized_df.drop("row")), config)
    sampled_df = _sample_blocks(sized_df, *allocation)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return sampled_df.select("row", exploded_copies).select("row.*")


def _add_size_and_sample_key(
    docs: DataFrame, seed: int, *extra_cols: Column
) -> DataFrame:
    size_udf = make_text_udf(
        lambda texts: [len(text.split()) for text in as_bytes(texts)], "long"
    )
    sized_df = docs.select(
        doc_id(),
        col("source").cast("string").alias("source"),
        size_udf(sanitize_text()).alias("size"),
        xxhash64(lit(seed), doc_id(), sanitize_text()).alias("draw"),
        *extra_cols,
    )
    # Duplicate rows would all hash to the same shard, so salt hot IDs by row position.
    is_hot = find_hot_keys(sized_df, ["doc_id"]).is_hot()
    sample_key = when(is_hot, xxhash64("draw", "row_hash")).otherwise(col("draw"))
    return (
        with_row_hash(sized_df, "doc_id")
        .withColumn("draw", sample_key)
        .drop("row_hash")
    )


def _make_weight_fn(
    config: Recipe, get_names: Callable[[], list]
) -> Callable[[Source, int], Fraction]:
    """Build a weight lookup by source name and index, calling ``get_names`` only if needed."""
    weights = (
        config.weights(get_names()) if callable(config.weights) else config.weights
    )
    is_sequence = isinstance(weights, Sequence)

    def get_weight(name: Source, source_no: int) -> Fraction:
        weight = (
            weights[source_no % len(weights)] if is_sequence else weights.get(name, 0)
        )
        if weight < 0:
            raise ValueError("weights must not be negative")
        return Fraction(weight)

    return get_weight


def _compute_shard_size(total_load: int) -> Real:
    return max(MIN_SHARD_WORDS, total_load / MAX_FULL_SHARDS)


def _compute_block_size(smallest_target: Real, config: Recipe) -> int:
    return max(1, min(config.block_words, smallest_target // MIN_BLOCKS_PER_SOURCE))


def _apportion(sized_df: DataFrame, config: Recipe) -> tuple[KeyedTable, KeyedTable]:
    """Build the lookup tables of per-source targets and per-shard quotas."""
    spark = sized_df.sparkSession
    stats = (
        sized_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES_IN_MEMORY + 1)
    )
    if len(stats) > MAX_SOURCES_IN_MEMORY:
        with workspace(spark, "apportionment") as ws:
            return _apportion_distributed(sized_df, config, ws)
    stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, row_counts = ([row[column] for row in stats] for column in range(3))
    get_weight = _make_weight_fn(config, lambda: names)
    weights = [get_weight(name, source_no) for source_no, name in enumerate(names)]
    caps = [config.max_repeats * size for size in sizes]
    targets = allocate_capped_shares(weights, Fraction(config.share) * sum(sizes), caps)

    # Count each row as one extra word so that sources with many empty texts are also sharded.
    loads = [size + n_rows for size, n_rows in zip(sizes, row_counts)]
    shard_words = _compute_shard_size(sum(loads))
    columns = {
        "source": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "n_shards": pa.array(
            (math.ceil(load / shard_words) for load in loads), pa.int64()
        ),
    }
    sources_df = spark.createDataFrame(pa.table(columns))
    sources = KeyedTable(broadcast(sources_df), SkewedKey(["source"], hot={}))
    shards_df = (
        _with_shard(sized_df, sources).groupBy("source_no", "shard").agg(F.sum("size"))
    )
    quotas = _compute_shard_quotas(
        sorted(shards_df.collect()), weights, targets, config
    )
    return sources, KeyedTable(broadcast(spark.createDataFrame(quotas)), SHARD_KEY)


def _apportion_distributed(
    sized_df: DataFrame, config: Recipe, ws: Workspace
) -> tuple[KeyedTable, KeyedTable]:
    """Build the same tables as :func:`_apportion` on the executors instead of the driver."""
    totals = ws.summarize(sized_df, ["source"], F.sum("size").alias("size"))
    n_words, n_rows = totals.table.agg(F.sum("size"), F.sum("n_rows")).first()
    sorted_df = totals.table.orderBy(asc_nulls_last("source")).select(
        "source", "size", "n_rows"
    )
    get_weight = _make_weight_fn(
        config, lambda: sorted_df.select("source").toArrow()["source"].to_pylist()
    )
    indexed = sorted_df.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    stats = ws.store(
        indexed.toDF("source string, size long, n_rows long, source_no long")
    ).rdd
    max_repeats = config.max_repeats
    shard_words = _compute_shard_size(n_words + n_rows)

    def make_party(row: Row, cap: int) -> Party:
        return Party(row.source_no, get_weight(row.source, row.source_no), cap)

    word_parties = stats.map(lambda row: make_party(row, max_repeats * row.size))
    level = compute_share_level(word_parties, Fraction(config.share) * n_words)

    def build_source_row(row: Row) -> tuple:
        target = float(make_party(row, max_repeats * row.size).share(level))
        n_shards = math.ceil((row.size + row.n_rows) / shard_words)
        return row.source, row.source_no, row.size, target, n_shards

    schema = (
        "source string, source_no long, source_size long, target double, n_shards long"
    )
    sources_df = persist_result(stats.map(build_source_row).toDF(schema), "mix-sources")
    sources = KeyedTable(sources_df.hint("merge"), totals.key)

    targets = word_parties.map(lambda party: party.share(level)).filter(bool)
    total = targets.sum()
    block_size = _compute_block_size(targets.min() if total else 0, config)
    shards_df = ws.store(
        _with_shard(sized_df, sources)
        .groupBy("source", "source_no", "shard")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "source_no")
        .agg(sort_array(collect_list(struct("shard", "size"))).alias("shards"))
    )

    def get_caps(row: Row) -> list[int]:
        return [max_repeats * shard.size // block_size for shard in row.shards]

    def allocate_to_shards(row: Row) -> list[tuple]:
        counts = allocate_sainte_lague(
            [shard.size for shard in row.shards], row.blocks, get_caps(row)
        )
        return [
            (row.source_no, *shard, n_blocks * block_size)
            for shard, n_blocks in zip(row.shards, counts)
        ]

    block_parties = shards_df.rdd.map(lambda row: make_party(row, sum(get_caps(row))))
    blocks_df = allocate_sainte_lague_distributed(
        block_parties, round(total / block_size)
    ).toDF("source_no long, blocks long")
    quotas = shards_df.join(blocks_df.hint("merge"), "source_no").rdd.flatMap(
        allocate_to_shards
    )
    schema = "source_no long, shard long, shard_size long, quota long"
    return sources, KeyedTable(
        persist_result(quotas.toDF(schema), "mix-quotas").hint("merge"), SHARD_KEY
    )


def _compute_shard_quotas(
    shards: Sequence[tuple[int, int, int]],
    weights: Sequence[Real],
    targets: Sequence[Fraction],
    config: Recipe,
) -> pa.Table:
    """Compute each shard's word quota from sorted ``(source_no, shard, size)`` tuples."""
    block_size = _compute_block_size(
        min((target for target in targets if target), default=0), config
    )
    sizes, caps = defaultdict(list), defaultdict(list)
    for source_no, _, size in shards:
        sizes[source_no].append(size)
        caps[source_no].append(config.max_repeats * size // block_size)
    source_caps = [sum(caps[source_no]) for source_no in range(len(weights))]
    quotas = [
        shard_blocks * block_size
        for source_no, source_blocks in enumerate(
            allocate_sainte_lague(
                weights, round(sum(targets) / block_size), source_caps
            )
        )
        for shard_blocks in allocate_sainte_lague(
            sizes[source_no], source_blocks, caps[source_no]
        )
    ]
    columns = [*([shard[column] for shard in shards] for column in range(3)), quotas]
    names = ["source_no", "shard", "shard_size", "quota"]
    return pa.table([pa.array(column, pa.int64()) for column in columns], names)


def _with_shard(sized_df: DataFrame, sources: KeyedTable) -> DataFrame:
    return sources.attach(sized_df, spread_by="draw").withColumn(
        "shard", pmod("draw", "n_shards")
    )


def _sample_blocks(
    sized_df: DataFrame, sources: KeyedTable, quotas: KeyedTable
) -> DataFrame:
    size = col("size")
    shard_window = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id")
    start = (
        F.sum(size).over(shard_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    full_passes = expr("quota DIV greatest(shard_size, 1)")
    remainder = col("quota") - full_passes * col("shard_size")
    extra_words = least(greatest(remainder - col("start"), lit(0)), size)
    return (
        quotas.attach(_with_shard(sized_df, sources), spread_by="draw")
        .withColumn("start", start)
        .withColumn("taken", full_passes * size + extra_words)
        .withColumn("copies", expr("(2 * taken + size) DIV greatest(2 * size, 1)"))
    )
