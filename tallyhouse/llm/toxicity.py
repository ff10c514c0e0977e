"""Detect toxic passages as maximal-scoring segments of token log-odds.

Training assigns each word its log-odds of toxic versus clean text, smoothed with Dirichlet priors.
Ordinary words get a slightly negative background score, so a passage scores high only where toxic
words cluster, however much clean text surrounds it. One linear scan (Ruzzo and Tompa, 1999) finds
all maximal segments. Their scores in clean text follow an extreme value distribution (Karlin and
Altschul, 1990), which gives each segment's surprise (negative log E-value) for a text of that
length. The surprises of the significant segments are summed and calibrated into a document score.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    least,
    left,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    transform,
    udf,
    unhex,
    when,
)

from tallyhouse.llm.jaccard.shingles import hash_shingles
from tallyhouse.llm.texts import (
    as_bytes,
    doc_id,
    select_id_and_text,
    map_slices,
    make_text_udf,
    sanitize_text,
)
from tallyhouse.llm.training import Calibration, sample_labels
from tallyhouse.llm.workspace import (
    KeyedTable,
    Workspace,
    find_hot_keys,
    persist_result,
    workspace,
)

# A token is a run of ASCII letters, digits and non-ASCII characters.
TOKEN_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if TOKEN_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
)
OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"
# Words with the same prefix share a prior, so rare inflections can still be scored.
STEM_LENGTH = 5
# The segment statistics require a negative expected score for ordinary text.
MAX_BACKGROUND_LOG_ODDS = -0.01
# One in this many training examples is held out for calibration.
CALIBRATION_SHARE = 4
# A word's document frequency in toxic texts and in all texts, then its term frequency in each.
COUNT_COLUMNS = ("toxic", "seen", "toxic_uses", "uses")
# A lexicon that would take more memory than this stays a DataFrame and is joined to the texts.
MAX_SHIPPED_BYTES = 32 * 2**20
# Approximate memory overhead per term, excluding its characters.
TERM_OVERHEAD_BYTES = 100
SCAN_TYPE = "struct<n_tokens: long, segments: array<struct<start: long, end: long, score: double>>>"


class Segment(NamedTuple):
    """The token range from ``start`` to ``end`` (exclusive), with its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments of a token sequence, in time linear in the ``hits``.

    ``hits`` are the ordered (position, score) pairs of tokens with a positive score. Every other
    token gets the ``background`` score, which is negative.
    """
    candidates: list[_Candidate] = []
    total, n_scanned = 0.0, 0
    for position, score in hits:
        start = position
        before = total + background * (position - n_scanned)
        total, n_scanned = before + score, position + 1
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            before = merged.before
            lower = merged.lower
        candidates.append(_Candidate(start, n_scanned, before, total, lower))
    return [Segment(seg.start, seg.end, seg.after - seg.before) for seg in candidates]


@dataclass(frozen=True)
class Lexicon:
    """In-memory log-odds lookup by word, falling back to the stem and then to ``ordinary``."""

    words: Mapping[str, float]
    stems: Mapping[str, float]
    ordinary: float

    @classmethod
    def of(cls, terms: list[Row], background: float) -> "Lexicon":
        """Build a lexicon from rows with ``term``, ``is_stem`` and ``log_odds``."""
        words = {row["term"]: row["log_odds"] for row in terms if not row["is_stem"]}
        stems = {row["term"]: row["log_odds"] for row in terms if row["is_stem"]}
        return cls(words, stems, background)

    def is_empty(self) -> bool:
        """Return whether the lexicon has no words."""
        return not self.words

    def scan(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Return ``passthrough`` and a ``scan`` struct of ``n_tokens`` and maximal ``segments``.

        Segment offsets are in code points.
        """
        return docs.select(
            passthrough,
            make_text_udf(self._scan, SCAN_TYPE)(sanitize_text()).alias("scan"),
        )

    def _scan(self, texts: pa.Array) -> list[tuple]:
        vocabulary, token_ids, offsets = _tokenize(texts)
        stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH)
        log_odds = pc.coalesce(
            _lookup_scores(vocabulary, self.words), _lookup_scores(stems, self.stems)
        )
        scores = log_odds.fill_null(self.ordinary).to_numpy()[token_ids]
        return [
            (len(text_scores), self._spans(text, text_scores))
            for text, text_scores in zip(texts, np.split(scores, offsets[1:-1]))
        ]

    def _spans(
        self, text: pa.Scalar, scores: np.ndarray
    ) -> list[tuple[int, int, float]]:
        positions = np.flatnonzero(scores > 0)
        if not len(positions):
            return []
        segments = find_maximal_segments(
            zip(positions.tolist(), scores[positions].tolist()), self.ordinary
        )
        spans = np.fromiter(
            (token.span() for token in TOKEN_PATTERN.finditer(text.as_py())), (int, 2)
        )
        return [
            (spans[start, 0], spans[end - 1, 1], score)
            for start, end, score in segments
        ]


@dataclass(frozen=True)
class StoredLexicon:
    """A :class:`Lexicon` too large to send to executors, stored as a DataFrame.

    ``terms`` has the columns ``term``, ``is_stem`` and ``log_odds``.
    """

    terms: DataFrame
    ordinary: float

    def is_empty(self) -> bool:
        """Return whether the lexicon has no terms."""
        return self.terms.isEmpty()

    def scan(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Return the same rows as :meth:`Lexicon.scan` by joining texts to their lexicon terms."""
        digest = unhex(sha2(sanitize_text(), 256))
        keyed_docs = docs.select(
            passthrough, sanitize_text().alias("text"), digest.alias("digest")
        )
        with workspace(docs.sparkSession, "lexicon") as ws:
            texts = ws.summarize(
                keyed_docs, ["digest"], any_value("text").alias("text")
            )
            schema = "digest binary, term string, is_stem boolean"
            text_terms = ws.store(
                map_slices(texts.table, _extract_distinct_terms, schema)
            )
            terms = KeyedTable(
                self.terms, find_hot_keys(text_terms, ["term", "is_stem"])
            )
            term_list = collect_list(struct(*self.terms.columns)).alias("terms")
            matches = (
                terms.attach(text_terms, spread_by="digest")
                .groupBy("digest")
                .agg(term_list)
            )
            matches = KeyedTable(persist_result(matches, "listed-terms"), texts.key)
        background = self.ordinary

        def scan_text(text: str, terms: list[Row] | None) -> tuple:
            ((n_tokens, spans),) = Lexicon.of(terms or [], background)._scan(
                pa.array([text])
            )
            return n_tokens, [
                (int(start), int(end), score) for start, end, score in spans
            ]

        scan = udf(scan_text, SCAN_TYPE, useArrow=False)("text", "terms")
        joined = matches.attach_stored(keyed_docs, "digest", "left")
        return joined.withColumn("scan", scan).drop("text", "digest", "terms")


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores.

    Clean text of n tokens is expected to have ``exp(log_rate - decay * x) * n`` segments that score
    at least x.
    """

    decay: float
    log_rate: float
    max_e_value: float

    def passages(self, scan: Column) -> Column:
        """Return a scan's significant segments, each with its ``surprise``: -ln of its E-value."""
        log_expected = self.log_rate + log(scan["n_tokens"])
        segments = transform(
            scan["segments"],
            lambda seg: seg.withField(
                "surprise", self.decay * seg["score"] - log_expected
            ),
        )
        return F.filter(
            segments, lambda seg: seg["surprise"] >= -math.log(self.max_e_value)
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the total surprise of a scan's significant segments."""
        surprises = self.passages(scan)["surprise"]
        return log1p(aggregate(surprises, lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts in one pass without a shuffle, unless the lexicon's size requires a join."""

    lexicon: Lexicon | StoredLexicon
    law: ExtremeValueDistribution
    calibration: Calibration

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its ``score`` from 0 to 1, and its toxic ``passages``.

        A passage has ``start`` and ``end`` (zero-based code point offsets, end exclusive),
        ``score`` and ``surprise``. A text without passages, such as a null or empty one, gets the
        score of clean text. Long texts are scanned in full, duplicate rows get the same score, null
        ids are preserved, other columns are ignored, and empty input gives empty output.
        """
        scanned = self.lexicon.scan(docs, doc_id())
        scan = col("scan")
        return scanned.select(
            "doc_id",
            self._score(scan).alias("score"),
            self.law.passages(scan).alias("passages"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, with all their columns."""
        scanned = self.lexicon.scan(docs, struct("*").alias("row"))
        return scanned.filter(self._score(col("scan")) < threshold).select("row.*")

    def _score(self, scan: Column) -> Column:
        return self.calibration.probability(self.law.evidence(scan))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    prior_weight: float = 10.0,
    min_log_odds: float = 1.5,
    max_e_value: float = 0.05,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    If no word is predictive of toxicity, for example when the labels are empty or all of one class,
    every text has zero evidence and scores below 0.5.

    Args:
        max_examples: maximum number of labelled documents to train on; each is read in full.
        prior_weight: strength of each word's Dirichlet prior, as a pseudo-count.
        min_log_odds: words with log-odds below this threshold get the background score.
        max_e_value: a segment is significant if clean text is expected to have at most this many
            segments with an equal or higher score.
    """
    with workspace(docs.sparkSession, "toxicity") as ws:
        examples = _deduplicate_examples(
            docs, sample_labels(labels, "toxic", max_examples), ws
        )
        schema = ", ".join(
            [
                "word string",
                "set_aside boolean",
                *(f"{n} double" for n in COUNT_COLUMNS),
            ]
        )
        partial_counts = map_slices(examples, _count_words, schema)
        counts = ws.store(_sum_counts(partial_counts, "word", "set_aside"))
        options = (prior_weight, min_log_odds, ws)

        train_lexicon = _learn_lexicon(counts.filter("NOT set_aside"), *options)
        holdout = examples.filter("set_aside")
        scans = ws.store(train_lexicon.scan(holdout, col("label")))
        null_dist = _fit_distribution(
            scans.filter("label = 0").select("scan.*"), min_log_odds, max_e_value
        )
        samples = scans.select(null_dist.evidence(col("scan")), "label").take(
            max_examples
        )
        calibration = _calibrate([] if train_lexicon.is_empty() else samples)
        return ToxicityModel(
            _learn_lexicon(_sum_counts(counts, "word"), *options),
            null_dist,
            calibration,
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, each token's index into it, and each text's token offset.

    A text without words has one empty token.
    """
    cleaned = [
        text.translate(SEPARATOR_TO_SPACE_TABLE).strip() for text in as_bytes(texts)
    ]
    token_lists = pc.ascii_split_whitespace(pa.array(cleaned, pa.string()))
    raw_tokens = token_lists.flatten().dictionary_encode()
    trimmed = pc.replace_substring_regex(raw_tokens.dictionary, OUTER_PUNCTUATION, "")
    words = pc.utf8_lower(trimmed).dictionary_encode()
    token_ids = words.indices.take(raw_tokens.indices).to_numpy()
    return words.dictionary, token_ids, token_lists.offsets.to_numpy()


def _lookup_scores(terms: pa.Array, scores: Mapping[str, float]) -> pa.Array:
    indices = pc.index_in(terms, pa.array(list(scores), pa.string()))
    return pa.array(list(scores.values()), pa.float64()).take(indices)


def _extract_distinct_terms(texts: pa.RecordBatch) -> tuple:
    """Return the distinct words and stems of each text, keyed by its ``digest``."""
    vocabulary, token_ids, offsets = _tokenize(texts["text"])
    stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH).dictionary_encode()
    terms = pa.concat_arrays([vocabulary, stems.dictionary])
    row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    term_ids = np.stack(
        [token_ids, len(vocabulary) + stems.indices.to_numpy()[token_ids]]
    )
    row_ids, term_ids = np.divmod(
        np.unique(row_ids * len(terms) + term_ids), len(terms)
    )
    return (
        texts["digest"].take(row_ids),
        terms.take(term_ids),
        term_ids >= len(vocabulary),
    )


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, ws: Workspace
) -> DataFrame:
    """Return labelled texts without exact or near duplicates, whose rare words would look toxic.

    Texts with the same label are near duplicates if their minimum or maximum shingle hashes are
    equal. Duplicate rows of one document share its weight.
    """

    def compute_sketches(texts: pa.Array) -> list[np.ndarray]:
        hash_sets = (hash_shingles(text).view(np.int64) for text in as_bytes(texts))
        return [
            hashes[[0, -1]] if len(hashes) else np.zeros(2, np.int64)
            for hashes in hash_sets
        ]

    texts = select_id_and_text(docs)
    examples = (
        texts.join(broadcast(labels), "doc_id")
        .withColumn("sketch", make_text_udf(compute_sketches, "array<long>")("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("sketch").alias("sketch"), (1 / count("*")).alias("weight"))
    )
    for hash_index in range(2):
        duplicate_groups = examples.groupBy("label", col("sketch")[hash_index])
        examples = duplicate_groups.agg(F.min(struct("*")).alias("first")).select(
            "first.*"
        )
    is_holdout = pmod(F.hash("doc_id"), lit(CALIBRATION_SHARE)) == 0
    examples = ws.store(
        examples.select("doc_id", "label", "weight", is_holdout.alias("set_aside"))
    )
    return texts.join(broadcast(examples), "doc_id")


def _count_words(examples: pa.RecordBatch) -> tuple:
    """Compute ``COUNT_COLUMNS`` for each word, separately for training and holdout examples."""
    vocabulary, token_ids, offsets = _tokenize(examples["text"])
    row_ids = np.repeat(np.arange(len(examples)), np.diff(offsets))
    pairs, freqs = np.unique(row_ids * len(vocabulary) + token_ids, return_counts=True)
    row_ids, token_ids = np.divmod(pairs, len(vocabulary))
    label, weight, is_holdout = (
        np.asarray(examples[name])[row_ids] for name in ("label", "weight", "set_aside")
    )
    bins = 2 * token_ids + is_holdout
    used_bins = np.flatnonzero(np.bincount(bins))
    counts = (
        np.bincount(bins, weight * n)[used_bins]
        for n in (label, 1, label * freqs, freqs)
    )
    return vocabulary.take(used_bins // 2), used_bins % 2 == 1, *counts


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _learn_lexicon(
    counts: DataFrame, prior_weight: float, min_log_odds: float, ws: Workspace
) -> Lexicon | StoredLexicon:
    """Estimate term log-odds, smoothing stems towards the corpus and words towards their stems.

    Scores use document frequency, so that one text repeating a word cannot dominate its score. That
    alone would make common words look toxic when toxic texts are shorter than clean ones, so each
    word's odds ratio is capped at the ratio given by its term frequencies.
    """
    words = counts.filter("word != ''").withColumn(
        "stem", left("word", lit(STEM_LENGTH))
    )
    n_toxic, n_total, n_toxic_tokens, n_tokens = _sum_counts(words).first()
    if not n_toxic or math.isclose(n_toxic, n_total):
        return Lexicon({}, {}, MAX_BACKGROUND_LOG_ODDS)
    n_clean = n_total - n_toxic
    clean_count = expr("seen - toxic")
    tf_ratio = expr("try_divide(toxic_uses, uses - toxic_uses)") * (
        n_tokens / n_toxic_tokens - 1
    )
    toxic_count = least(
        "toxic", when(tf_ratio >= 0, clean_count * tf_ratio * n_toxic / n_clean)
    )
    words = words.withColumns({"toxic": toxic_count, "seen": clean_count + toxic_count})

    def add_log_odds(terms: DataFrame, prior: Column) -> DataFrame:
        toxic_rate = (col("toxic") + prior_weight * prior) / (
            col("seen") + prior_weight
        )
        log_odds = log(toxic_rate / (1 - toxic_rate)) - math.log(n_toxic / n_clean)
        return terms.withColumns({"share": toxic_rate, "log_odds": log_odds})

    is_toxic = col("log_odds") >= min_log_odds
    stems = add_log_odds(_sum_counts(words, "stem"), lit(n_toxic / n_total))
    # Subtract each word's own counts from its stem's to avoid double counting.
    stem_counts = stems.select(
        "stem", struct("toxic", "seen").alias("kin"), is_toxic.alias("stem_is_listed")
    )
    word_prior = (
        col("kin.toxic") - col("toxic") + prior_weight * n_toxic / n_total
    ) / (col("kin.seen") - col("seen") + prior_weight)
    words = add_log_odds(words.join(stem_counts, "stem"), word_prior).filter(
        is_toxic | col("stem_is_listed")
    )
    stat_cols = ("toxic", "seen", "log_odds")
    stem_entries = stems.filter(is_toxic).selectExpr(
        "stem AS term", "true AS is_stem", *stat_cols
    )
    word_entries = words.selectExpr("word AS term", "false AS is_stem", *stat_cols)
    entries = ws.store(word_entries.union(stem_entries))

    is_toxic_word = is_toxic & ~col("is_stem")
    totals = entries.agg(
        F.sum(when(is_toxic_word, col("toxic"))),
        F.sum(when(is_toxic_word, clean_count)),
        F.sum(octet_length("term") + TERM_OVERHEAD_BYTES),
    ).first()
    hits_in_toxic, hits_in_clean, n_bytes = (total or 0 for total in totals)
    other_toxic = n_toxic - hits_in_toxic
    other_clean = n_clean - hits_in_clean
    background_ratio = (
        (other_toxic + 1) / (n_toxic + 1) * (n_clean + 1) / (other_clean + 1)
    )
    background = min(math.log(background_ratio), MAX_BACKGROUND_LOG_ODDS)
    log_odds = when(is_toxic, col("log_odds")).otherwise(background)
    terms = entries.select("term", "is_stem", log_odds.alias("log_odds"))
    if n_bytes > MAX_SHIPPED_BYTES:
        return StoredLexicon(persist_result(terms, "lexicon"), background)
    return Lexicon.of(terms.collect(), background)


def _fit_distribution(
    clean_scans: DataFrame, min_score: float, max_e_value: float
) -> ExtremeValueDistribution:
    """Fit a peaks-over-threshold model to segment scores by maximum likelihood.

    The threshold is ``min_score``, the lowest possible segment score. One pseudo-observation, with
    the theoretical expected excess for true log-odds, stabilises the fit when segments are scarce.
    """
    excess = aggregate("segments.score", lit(0.0), lambda acc, x: acc + x - min_score)
    totals = clean_scans.agg(
        F.sum("n_tokens"), F.sum(size("segments")), F.sum(excess)
    ).first()
    n_tokens, n_segments, total_excess = ((total or 0) + 1 for total in totals)
    decay = n_segments / total_excess
    return ExtremeValueDistribution(
        decay, math.log(n_segments / n_tokens) + decay * min_score, max_e_value
    )


def _calibrate(samples: Iterable[tuple[float, int]]) -> Calibration:
    """Fit a calibration to (evidence, label) pairs.

    Pseudo-observations keep zero evidence clean and strong evidence toxic when labels are scarce.
    """
    pseudo_samples = [(0.0, 0), (0.0, 0), (math.log1p(20), 1)]
    data = np.array(sorted([*map(tuple, samples), *pseudo_samples]))
    return Calibration.fit(data[:, :1], data[:, 1])
