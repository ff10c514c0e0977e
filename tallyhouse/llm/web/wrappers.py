"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page once into a layout and its text blocks.
2. Pick each host's most common non-stub layout as its *exemplar*. Align every distinct layout to
   it with simple tree matching, so that corresponding nodes share a *slot*.
3. Classify a slot as template if its text repeats across the host's articles, else as variable.
4. Select the content nodes once per layout and use them to filter the blocks of all its pages.

No step collects a host's pages in one place, so the crawl can be arbitrarily skewed by host.
"""

from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    floor,
    inline,
    length,
    lit,
    log2,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.texts import map_slices, make_text_udf, sanitize_text
from tallyhouse.llm.web.alignment import match_trees
from tallyhouse.llm.web.content import SlotStats, select_content_nodes
from tallyhouse.llm.web.dom import HEADINGS, parse_page, parse_layout
from tallyhouse.llm.workspace import KeyedTable, Workspace, persist_result, workspace
from tallyhouse.operators.joins import broadcast_if_small

HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# A layout whose log2 size is more than this far below its host's average is a stub, e.g. an error
# page. Stubs are still aligned, but contain too little of the template to be the exemplar.
STUB_LOG2_SIZE_GAP = 2
PARSED_TYPE = """struct<
    layout: string,
    article: binary,
    blocks: array<struct<node: int, text: string>>,
    fillings: array<struct<node: int, digest: binary, chars: long, link_chars: long>>
>"""


def extract_main_text(pages: DataFrame, *, template_share: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Blocks are joined with ``\\n`` in document order; ``<br>`` becomes whitespace within a block.
    Malformed HTML is parsed much as in a browser. Null, empty and template-only pages yield empty
    text. Extraction uses only the page's own markup if its url is null or has no host, or if it is
    the host's only page. Duplicate articles count once for induction, but each gets an output row.
    Long pages are not truncated, null ids are preserved, other columns are ignored, and empty
    input gives empty output. Among equally common layouts, the shortest becomes the exemplar.

    Args:
        template_share: a slot is classified as template if at least this fraction of the articles
            that populate it duplicate another article's text in that slot.
    """
    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        coalesce(host, md5(sanitize_text("html"))).alias("host"),
        make_text_udf(_parse_pages, PARSED_TYPE)(sanitize_text("html")).alias("page"),
    ).select("page_id", "url", "host", "page.*")
    layout_key = unhex(md5(concat_ws("\n", "host", "layout")))
    parsed = persist_result(parsed.withColumn("layout_key", layout_key), "parsed-pages")

    with workspace(pages.sparkSession, "wrappers") as ws:
        layout_aggs = (any_value(column).alias(column) for column in ("host", "layout"))
        layouts = ws.summarize(parsed, ["layout_key"], *layout_aggs)
        aligned = replace(layouts, table=ws.store(_align_layouts(layouts.table, ws)))
        slot_stats = _compute_slot_stats(parsed, aligned, template_share, ws)
        masks = persist_result(
            _build_content_masks(aligned.table, slot_stats), "wrappers"
        )

    with_masks = replace(layouts, table=broadcast_if_small(masks)).attach_stored(
        parsed, "page_id"
    )
    content = F.filter("blocks", lambda block: col("is_content")[block["node"]])
    return with_masks.select(
        "page_id", "url", array_join(content["text"], "\n").alias("text")
    )


def _parse_pages(pages: pa.Array) -> list[tuple]:
    return [_build_page_record(html) for html in pages.to_pylist()]


def _build_page_record(html: str) -> tuple:
    """Build a ``PARSED_TYPE`` record. Each ``fillings`` entry summarizes all text in one node."""
    layout, blocks = parse_page(html)
    node_blocks = defaultdict(list)
    link_chars = defaultdict(int)
    for block in blocks:
        node_blocks[block.node].append(block.text)
        link_chars[block.node] += block.link_chars
    texts = {node: "".join(block_texts) for node, block_texts in node_blocks.items()}
    node_stats = [
        (node, xxhash.xxh3_64_digest(text.encode()), len(text), link_chars[node])
        for node, text in texts.items()
    ]
    # Fingerprint the headings and longest text, which match across duplicates even if ads differ.
    tags = [line.split(" ")[1] for line in layout.splitlines()]
    headings = [text for node, text in texts.items() if tags[node] in HEADINGS]
    fingerprint_texts = (
        [*headings, max(texts.values(), key=len)] if headings else texts.values()
    )
    article_hash = xxhash.xxh3_64_digest("\n".join(fingerprint_texts).encode())
    return (
        layout,
        article_hash,
        [(block.node, block.text) for block in blocks],
        node_stats,
    )


def _select_exemplars(layouts: DataFrame, ws: Workspace) -> KeyedTable:
    """Select the ``exemplar`` layout for each host."""
    size = length("layout")
    log2_size = floor(log2(size))
    hosts = ws.summarize(layouts, ["host"], avg(log2_size).alias("usual"))
    joined = hosts.attach(
        layouts.withColumnRenamed("n_rows", "n_pages"), spread_by="layout_key"
    )
    is_full = log2_size >= col("usual") - STUB_LOG2_SIZE_GAP
    rank_key = struct(
        is_full.alias("is_full"), "n_pages", (-size).alias("brevity"), "layout"
    )
    exemplars = joined.groupBy("host").agg(F.max(rank_key)["layout"].alias("exemplar"))
    return replace(hosts, table=ws.store(exemplars))


def _align_layouts(layouts: DataFrame, ws: Workspace) -> DataFrame:
    """Return each layout with its nodes' ``slots``. An unmatched node gets its own slot."""
    exemplars = _select_exemplars(layouts, ws)

    def match_batch(batch: pa.RecordBatch) -> tuple:
        pairs = zip(batch["layout"], batch["exemplar"])
        matches = [
            _match_to_exemplar(layout.as_py(), exemplar.as_py())
            for layout, exemplar in pairs
        ]
        return batch["layout_key"], batch["host"], batch["layout"], matches

    def to_slot_id(match: Column, node: Column) -> Column:
        unmatched_id = xxhash64("layout_key", node)
        return when(match.isNull(), unmatched_id).otherwise(xxhash64("host", match))

    matched = map_slices(
        exemplars.attach(layouts.drop("n_rows"), spread_by="layout_key"),
        match_batch,
        "layout_key binary, host string, layout string, matches array<int>",
        sized_by="layout",
    )
    return matched.select(
        "layout_key", "layout", transform("matches", to_slot_id).alias("slots")
    )


def _match_to_exemplar(layout: str, exemplar: str) -> list[int | None]:
    """Return the matching exemplar node index for each layout node, or ``None`` if unmatched."""
    nodes = parse_layout(layout)
    if layout == exemplar:
        return [node.number for node in nodes]
    matches = dict(match_trees(nodes[0], parse_layout(exemplar)[0]))
    return [matches.get(node.number) for node in nodes]


def _compute_slot_stats(
    parsed: DataFrame, aligned: KeyedTable, template_share: float, ws: Workspace
) -> KeyedTable:
    """Compute the :class:`SlotStats` fields for each slot over its host's distinct articles."""
    articles = parsed.groupBy("layout_key", "article").agg(
        F.min("fillings").alias("fillings")
    )
    with_slots = transform(
        "fillings", lambda stats: stats.withField("slot", col("slots")[stats["node"]])
    )
    duplicate_ratio = 1 - count_distinct("digest") / count_distinct("article")
    return ws.summarize(
        aligned.attach(articles, spread_by="article").select(
            "article", inline(with_slots)
        ),
        ["slot"],
        (duplicate_ratio >= template_share).alias("is_constant"),
        avg("chars").alias("mean_chars"),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
    )


def _build_content_masks(aligned: DataFrame, slot_stats: KeyedTable) -> DataFrame:
    """Build the wrapper for each ``layout_key``: an ``is_content`` mask over its nodes."""
    nodes = aligned.select("layout_key", posexplode("slots").alias("node", "slot"))
    stats_by_layout = (
        slot_stats.attach(nodes, spread_by="layout_key")
        .groupBy("layout_key")
        .agg(collect_list(struct("node", *SlotStats._fields)).alias("filled"))
    )

    def build_batch_masks(batch: pa.RecordBatch) -> tuple:
        masks = []
        for layout, slots in zip(batch["layout"].to_pylist(), batch["filled"]):
            nodes = parse_layout(layout)
            stats_by_node = {
                slot.pop("node"): SlotStats(**slot) for slot in slots.as_py() or ()
            }
            content = set(select_content_nodes(nodes, stats_by_node))
            masks.append([node.number in content for node in nodes])
        return batch["layout_key"], masks

    return map_slices(
        aligned.drop("slots").join(stats_by_layout, "layout_key", "left"),
        build_batch_masks,
        "layout_key binary, is_content array<boolean>",
        sized_by="layout",
    )
