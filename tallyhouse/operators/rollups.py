"""Totals and subtotals, with exact distinct counts at every level."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from tallyhouse.functions.measures import total


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_summaries(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge summaries that each have one row per key, like a null-safe full outer join."""
    rows = union_all(*dfs)
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in rows.drop(*keys).columns)
    )


def add_total_rows(rows: DataFrame, column: str, label: object) -> DataFrame:
    """Add a copy of each row with ``label`` in ``column``, so that grouping also yields a total.

    A row whose value already equals the label counts once in the total and gets no separate group.
    """
    values = when(col(column).eqNullSafe(label), array(lit(label)))
    return rows.withColumn(column, explode(values.otherwise(array(column, lit(label)))))


def explode_variants(*variants: Mapping[str, object]) -> Column:
    """Generate one row per variant in a ``select``; each maps names to literals or columns."""
    values = [lit(variant[name]) for variant in variants for name in variants[0]]
    return stack(lit(len(variants)), *values).alias(*variants[0])


def explode_ids(ids: Iterable[Column]) -> Column:
    """Unpivot ``ids`` in a ``select`` into rows of ``counter`` (index) and ``id`` (value)."""
    return explode_variants(
        *({"counter": index, "id": value} for index, value in enumerate(ids))
    )


def distinct_rollup(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    periods: Mapping[str, Column],
    levels: Mapping[str, Sequence[str]],
    counts: Mapping[str, Column],
    sums: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    """Count distinct ids for every combination of time grain and product level.

    Args:
        rows: the fact rows.
        keys: grouping columns common to all result rows.
        time: a coarse time column, such as the day.
        periods: maps each grain to the start of the period containing ``time``. The first grain
            must be the coarsest, and no other period may cross its boundaries.
        levels: maps each level name to its grouping columns.
        counts: maps each output column to the id to count. Null ids are ignored.
        sums: fact columns to sum in the same aggregation.
        details: additional grouping columns for the finest level. Each id is still counted once,
            so the detail rows add up to the total.

    Returns:
        ``keys``, ``period_kind``, ``period``, ``level``, the levels' columns (null where a level
        lacks them), the details, the counts and the sums.

    An id is counted at its first occurrence in a period, found by checking its previous occurrence
    with ``lag``. That makes distinct counts additive, so the facts are not replicated per
    combination. An id's window holds one row per time and product, however many facts it has.
    """
    product_cols = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    group_keys = [*keys, *product_cols, *details, time]
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    # Explode each fact to one row per counter. Only the first keeps the sums, to count them once.
    occurrences = rows.select(
        *group_keys, *sums, explode_ids(counts.values())
    ).withColumns({name: when(col("counter") == 0, col(name)) for name in sums})
    occurrences = occurrences.groupBy(*group_keys, "counter", "id").agg(
        count("*"), *sum_exprs
    )
    occurrences = occurrences.withColumn("longest_period", next(iter(periods.values())))
    # The coarsest level comes first, so that the others can reuse its shuffle.
    for level in sorted(levels, key=lambda level: len(levels[level])):
        id_window = Window.partitionBy(
            "id", "counter", "longest_period", *keys, *levels[level]
        )
        occurrences = occurrences.withColumns(
            {
                f"{level} opens": row_number().over(id_window.orderBy(time)) == 1,
                f"{level} previous": lag(time).over(id_window.orderBy(time)),
            }
        )

    count_exprs, grouping_sets = [], []
    for (grain, period_start), (level, columns) in product(
        periods.items(), levels.items()
    ):
        is_first = col(f"{level} opens") | (col(f"{level} previous") < period_start)
        count_exprs.append(count(when(is_first, col("id"))).alias(f"{level} {grain}"))
        grouping_sets.append(
            {
                "period_kind": grain,
                "period": period_start,
                "level": level,
                "ids": col(f"{level} {grain}"),
            }
            | {
                column: col(column) if column in columns else None
                for column in product_cols
            }
            | {
                column: col(column) if list(columns) == product_cols else None
                for column in details
            }
        )
    return (
        occurrences.groupBy(*group_keys, "counter")
        .agg(*count_exprs, *sum_exprs)
        .select(*keys, *sums, "counter", explode_variants(*grouping_sets))
        .groupBy(*keys, "period_kind", "period", "level", *product_cols, *details)
        .agg(
            *(
                total(when(col("counter") == index, col("ids"))).alias(name)
                for index, name in enumerate(counts)
            ),
            *sum_exprs,
        )
    )


def subtotal_cube(
    rows: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, object],
    counts: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``rows`` with subtotals for every combination of dimensions.

    Args:
        rows: the fact rows.
        keys: grouping columns that are never rolled up, such as the month.
        totals: maps each dimension to the label of its total. The first dimension may have high
            cardinality; the others must be low-cardinality codes.
        counts: maps each output column to the id whose distinct non-null values are counted.
        sums: maps each output column to the value to sum. Nulls count as 0.

    A plain ``CUBE`` replicates each fact per subtotal and distinct count before the shuffle.
    Here each id is first reduced to its *profile*, the set of code combinations it occurs with,
    whose size is bounded by the codes' cardinality. Ids with equal profiles are counted together,
    and only the profiles are replicated per subtotal.
    """
    primary_dim, *code_dims = totals
    # The grouping id is a bitmask: each bit says whether one code dimension is rolled up.
    grouping_id = explode(sequence(lit(0), lit(2 ** len(code_dims) - 1)))

    def label_totals(combination: Column | DataFrame) -> list[Column]:
        return [
            when(bit_get("subtotal", lit(bit)) == 1, totals[dim])
            .otherwise(combination[dim])
            .alias(dim)
            for bit, dim in enumerate(code_dims)
        ]

    ids = rows.select(*keys, *totals, explode_ids(counts.values())).filter(
        "id IS NOT NULL"
    )
    distinct_cells = array_distinct(
        transform("profile", lambda cell: struct(label_totals(cell)))
    )
    measures = (
        add_total_rows(ids, primary_dim, totals[primary_dim])
        .groupBy("id", "counter", primary_dim, *keys)
        .agg(sort_array(collect_set(struct(*code_dims))).alias("profile"))
        .groupBy(*keys, primary_dim, "profile")
        .agg(
            *(
                count_if(col("counter") == n).alias(name)
                for n, name in enumerate(counts)
            )
        )
        .withColumn("subtotal", grouping_id)
        .select(*keys, primary_dim, "subtotal", *counts, inline(distinct_cells))
    )
    if sums:
        cells = rows.groupBy(*keys, *totals).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )
        cells = add_total_rows(cells, primary_dim, totals[primary_dim]).withColumn(
            "subtotal", grouping_id
        )
        measures = union_all(
            measures,
            cells.select(*keys, primary_dim, "subtotal", *sums, *label_totals(cells)),
        )
    return (
        measures.groupBy(*keys, *totals, "subtotal")
        .agg(*(total(name).alias(name) for name in (*(sums or ()), *counts)))
        .drop("subtotal")
    )
