"""Tests for line-level deduplication and its index of sorted runs."""

from collections import defaultdict

import pytest

from tallyhouse.llm.dedup.line_index import MERGE_SETTINGS, LineIndex
from tallyhouse.llm.dedup.lines import dedup_lines, drop_repeated_lines
from tallyhouse.session import fallback_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, fail_once, physical_plan

BOILERPLATE_LINE = "This notice is on nearly every page."


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)
    canonical_ids = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    deduped_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        deduped_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return deduped_rows


@pytest.fixture
def batch(spark):
    """Return a factory that builds an index batch from ``line=[doc_ids]`` keyword arguments."""
    return lambda **doc_ids_by_line: spark.createDataFrame(
        [
            (line.encode(), doc_id)
            for line, ids in doc_ids_by_line.items()
            for doc_id in ids
        ],
        "key binary, doc_id long",
    )


def test_dedup_lines_matches_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(7)),
        *(
            (n, f"{'é' * 19}\n{'é' * 20}\n{'É' * 20 * (n % 2)}\n")
            for n in range(10, 14)
        ),
        (20, "only two documents hold this line\n" * 5),
        (21, "only two documents hold this line"),
        *(
            (n, f"{generate_text(n, 20)}\n {BOILERPLATE_LINE.upper()}\t\r")
            for n in range(100, 700)
        ),
        (50, BOILERPLATE_LINE),
        (900, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    assert_rows(
        dedup_lines(documents(spark, rows)).drop("row"), reference_line_dedup(rows)
    )


def test_persistent_index_deduplicates_incrementally(spark, folder):
    def deduplicate(*rows: tuple):
        docs_df = documents(spark, rows)
        deduped_df = drop_repeated_lines(
            docs_df, batches=1, index=LineIndex(folder, buckets=2)
        )
        assert deduped_df.columns == docs_df.columns
        return deduped_df.select("doc_id", "text")

    assert_rows(
        deduplicate((8, BOILERPLATE_LINE), (9, BOILERPLATE_LINE)),
        [(8, BOILERPLATE_LINE), (9, BOILERPLATE_LINE)],
    )
    assert_rows(
        deduplicate((1, f"Mine\n{BOILERPLATE_LINE}"), (2, None)),
        [(1, "Mine"), (2, None)],
    )


def test_runs_are_compacted_level_by_level(folder, batch):
    index = LineIndex(folder, buckets=2, fanout=2)
    run_layouts = []
    for doc_id in (3, 5, 1, 5, 4):
        index.add(batch(shared=[doc_id], twice=[doc_id % 2]))
        run_layouts.append(sorted((run.level, run.batches) for run in index.runs))
    assert run_layouts == [
        [(0, 1)],
        [(1, 2)],
        [(0, 1), (1, 2)],
        [(2, 4)],
        [(0, 1), (2, 4)],
    ]
    assert sorted(folder.names()) == sorted(
        [*(run.name for run in index.runs), "manifests"]
    )
    assert_rows(LineIndex(folder).repeated_lines(), [(b"shared", 5)])


def test_anti_join_drops_redundant_entries_without_shuffling_or_sorting_runs(
    spark, folder, batch
):
    index = LineIndex(folder)
    index.add(batch(full=[5, 6, 7, 8], open=[5]))
    unseen_df = index.unseen(batch(full=[1, 7, 9], open=[1, 5], new=[1]))
    with fallback_settings(spark, MERGE_SETTINGS):
        plan_nodes = physical_plan(unseen_df).split("\n\n")[0].splitlines()
    assert any("SortMergeJoin LeftAnti" in node for node in plan_nodes)
    run_side_nodes = [
        node for node in plan_nodes if ":" not in node and "Join" not in node
    ]
    assert not any("Exchange" in node or "Sort" in node for node in run_side_nodes)
    assert_rows(unseen_df.drop("place"), [(b"full", 9), (b"open", 1), (b"new", 1)])


def test_failed_batch_leaves_index_unchanged(spark, folder, batch, monkeypatch):
    fail_once(monkeypatch, LineIndex, "_write", OSError("power cut"), after=True)
    with pytest.raises(OSError):
        LineIndex(folder, buckets=2).add(batch(line=[1, 2, 3]))
    assert LineIndex(folder).repeated_lines().isEmpty()
    assert not spark.catalog.listTables(pattern="line_index*")


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
