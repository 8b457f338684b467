"""Detect licence notices anywhere in a text, using only Spark SQL.

A short notice barely affects a whole-document signature, so texts are split into overlapping
windows of shingles. Each window's MinHash bands are broadcast-joined to the template windows'
bands during the scan, so only hits are shuffled. The text around each hit is then verified
exactly: it must contain enough of the template's shingles.

The number of bands is derived rather than tuned. A template's size gives the minimum similarity
that some window must reach in any passage that passes verification, which in turn determines the
bands needed for the target collision probability.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    least,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.documents import DOCUMENT_KEY, select_keyed_text
from tripstrata.llm.license_texts import LICENSE_TEXTS
from tripstrata.llm.postings import LOWER, UPPER, WORD_PATTERN, tokenize_words
from tripstrata.operators.joins import broadcast_if_small, null_safe_join
from tripstrata.runtime.workspace import materialize
from tripstrata.sources.tables import create_metadata_df

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MIN_COLLISION_PROBABILITY = 0.9999
WINDOW_SHINGLES = 8
# Unrelated texts share no five-word shingle, so longer bands would have nothing to filter out.
ROWS_PER_BAND = 1
# Limits the size of the broadcast band table.
MAX_TEMPLATE_BANDS = 2_000_000


class BandingConfig(NamedTuple):
    """Shingling, windowing and LSH banding parameters for a group of templates."""

    shingle_words: int
    window: int
    stride: int
    n_bands: int


class LicenseTemplate(NamedTuple):
    """One tokenised and shingled licence notice."""

    license: str
    words: list[str]
    shingle_words: int
    shingles: list[str]

    @property
    def cut(self) -> tuple[int, int, int]:
        """Shingle length, window size and stride. Single-shingle templates use a window of 1."""
        window = WINDOW_SHINGLES if len(self.words) > self.shingle_words else 1
        return self.shingle_words, window, max(window // 2, 1)

    def least_similarity(self, min_containment: float) -> float:
        """Return a lower bound on the Jaccard similarity of the best-matching pair of windows.

        Assumes word substitutions are the only edits. Non-overlapping windows cover the passage,
        so one of them holds at least the average number of intact shingles.
        """
        _, window, stride = self.cut
        n_shingles = len(self.words) - self.shingle_words + 1
        n_windows = math.ceil((n_shingles + stride - 1) / window)
        n_shared = math.ceil(round(min_containment * len(self.shingles) / n_windows, 9))
        return n_shared / (window + min(window, n_shingles) - n_shared)


def collision_probability(similarity: float, rows_per_band: int, n_bands: int) -> float:
    """Return the probability that two sets collide in at least one band."""
    return 1 - (1 - similarity**rows_per_band) ** n_bands


def parse_templates(
    texts: Mapping[str, Iterable[str]], shingle_words: int
) -> list[LicenseTemplate]:
    """Build a template per notice. A notice shorter than `shingle_words` becomes one shingle."""
    templates = []
    for name, notices in texts.items():
        for notice in notices:
            words = re.findall(
                WORD_PATTERN, notice.translate(str.maketrans(UPPER, LOWER))
            )
            if not words:
                raise ValueError(f"a wording of {name} has no words")
            size = min(shingle_words, len(words))
            shingles = {
                " ".join(words[i : i + size]) for i in range(len(words) - size + 1)
            }
            templates.append(LicenseTemplate(name, words, size, sorted(shingles)))
    return templates


def plan_bands(
    templates: list[LicenseTemplate],
    min_containment: float,
    rows_per_band: int,
    min_probability: float,
) -> dict[tuple, BandingConfig]:
    """Find the fewest bands per windowing scheme that give every template `min_probability` recall."""
    if not (templates and 0 < min_containment <= 1 and 0 < min_probability < 1):
        raise ValueError(
            "give a template, a containment in (0, 1] and a probability in (0, 1)"
        )
    n_bands = defaultdict(lambda: 1)
    for template in templates:
        min_similarity = template.least_similarity(min_containment)
        while (
            collision_probability(min_similarity, rows_per_band, n_bands[template.cut])
            < min_probability
        ):
            n_bands[template.cut] += 1
    if sum(len(t.words) * n_bands[t.cut] for t in templates) > MAX_TEMPLATE_BANDS:
        raise ValueError(
            "the templates are too long to broadcast; scan for fewer at a time"
        )
    return {
        windowing: BandingConfig(*windowing, count)
        for windowing, count in n_bands.items()
    }


def scan_licenses(
    docs: DataFrame,
    texts: Mapping[str, Iterable[str]] = LICENSE_TEXTS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    rows_per_band: int = ROWS_PER_BAND,
    min_probability: float = MIN_COLLISION_PROBABILITY,
) -> DataFrame:
    """Find the licences whose notices occur anywhere in each row's `text`.

    Matching ignores ASCII case, punctuation and whitespace. If several notices match the same
    passage, such as two versions of a licence, those with the most matching shingles are kept.
    Null and empty texts have no licence, duplicate rows get the same result, null ids are
    preserved, and other columns are ignored.

    Args:
        texts: mapping from licence name to its notice texts.

    Returns:
        A row for each input row: `doc_id`, `text_hash`, the sorted `licenses`, and the `matches`:
        `start` and `end` in words, `license`, and the `containment` of its shingles.
    """
    templates = parse_templates(texts, shingle_words)
    bandings = plan_bands(templates, min_containment, rows_per_band, min_probability)
    templates_df = create_metadata_df(
        docs.sparkSession,
        [
            (template_id, list(bandings).index(t.cut), *t)
            for template_id, t in enumerate(templates)
        ],
        "template int, own_banding int, license string, words array<string>, shingle_words int, "
        "shingles array<string>",
    )
    # Templates use stride 1 so that one of their windows aligns with any document window.
    template_bandings = [banding._replace(stride=1) for banding in bandings.values()]
    template_words = templates_df.selectExpr(
        "template", "own_banding", "words", "size(words) AS reach"
    )
    template_bands = (
        _compute_band_keys(template_words, template_bandings, rows_per_band)
        .filter("banding = own_banding")
        .select("key", "template", "reach")
        .distinct()
    )
    keyed_docs = select_keyed_text(docs)
    words = tokenize_words(col("text")).alias("words")
    hits = (
        _compute_band_keys(
            keyed_docs.select(*DOCUMENT_KEY, words),
            list(bandings.values()),
            rows_per_band,
        )
        .join(broadcast(template_bands), "key")
        .selectExpr(*DOCUMENT_KEY, "template", "int(start div reach * reach) AS near")
        .distinct()
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list(struct("template", "near")).alias("hits"))
    )
    candidates = (
        null_safe_join(
            keyed_docs,
            broadcast_if_small(materialize(hits, "license-hits")),
            DOCUMENT_KEY,
        )
        .select(*DOCUMENT_KEY, words, "hits")
        .select(*DOCUMENT_KEY, "words", inline("hits"))
    )
    max_distance = 2 * max(len(template.words) for template in templates)
    matches = _select_best_matches(
        _compute_containment(candidates, templates_df), min_containment, max_distance
    )
    results = null_safe_join(
        keyed_docs.select(DOCUMENT_KEY), matches, DOCUMENT_KEY, "left"
    ).withColumn("matches", coalesce("matches", array()))
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return results.select(*DOCUMENT_KEY, licenses, "matches")


def _compute_band_keys(
    df: DataFrame, bandings: list[BandingConfig], rows_per_band: int
) -> DataFrame:
    """Explode `words` into one row per `banding`, window `start` and band, with its LSH `key`."""
    other_cols = df.drop("words").columns
    shingled = df.select(
        *other_cols,
        *[
            _hash_shingles(size).alias(f"shingles_{size}")
            for size in sorted({banding.shingle_words for banding in bandings})
        ],
    )
    banding_structs = [
        f"named_struct('banding', {banding_id}, 'shingles', shingles_{size}, 'width', {window}, "
        f"'stride', {stride}, 'bands', sequence(1, {n_bands}))"
        for banding_id, (size, window, stride, n_bands) in enumerate(bandings)
    ]
    starts = "sequence(0, greatest(size(shingles) - width, 0) + stride - 1, stride)"
    banded = (
        shingled.selectExpr(*other_cols, f"inline(array({', '.join(banding_structs)}))")
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("*", "explode_outer(bands) AS band")
    )

    def minhash(band_row: int) -> Column:
        seed = f"bigint(band * {rows_per_band} + {band_row})"
        # A truncated window repeats its last shingle, which does not change the minimum.
        hashes = [
            expr(
                f"xxhash64(shingles[least(start + {offset}, size(shingles) - 1)] ^ {seed})"
            )
            for offset in range(WINDOW_SHINGLES)
        ]
        return when(col("width") == 1, hashes[0]).otherwise(least(*hashes))

    key = xxhash64("banding", *map(minhash, range(rows_per_band)))
    return banded.select(*other_cols, "banding", "start", key.alias("key"))


def _hash_shingles(size: int) -> Column:
    """Hash each shingle of `words`. A text under `size` words gets one hash, matching no template."""
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(size))
    starts = f"sequence(0, greatest(size(words) - {size}, 0))"
    return expr(f"transform({starts}, at -> xxhash64({shingle}))")


def _compute_containment(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute exact template containment around each hit by comparing shingles as strings."""
    template_shingles = templates_df.selectExpr(
        "template", "license", "shingle_words", "shingles", "size(words) AS reach"
    )
    regions = (
        candidates.join(broadcast(template_shingles), "template")
        .withColumn("first", expr("greatest(near - reach, 0)"))
        .withColumn(
            "region", expr(f"slice(words, first + 1, 3 * reach + {WINDOW_SHINGLES})")
        )
    )
    region_shingles = "transform(region, (word, at) -> array_join(slice(region, at + 1, shingle_words), ' '))"
    match_positions = "filter(sequence(0, size(seen) - 1), at -> array_contains(shingles, get(seen, at)))"
    # A passage may start at any matching shingle and be up to 25% longer than the template.
    passages = (
        "transform(found, opening -> "
        "filter(found, at -> at >= opening AND at + shingle_words <= opening + reach * 5 div 4))"
    )
    best_passage = (
        f"array_max(transform({passages}, passage -> named_struct("
        "'n_found', size(array_distinct(transform(passage, at -> seen[at]))), "
        "'brevity', passage[0] - array_max(passage), 'opening', passage[0])))"
    )
    return (
        regions.withColumn("seen", expr(region_shingles))
        .withColumn("found", expr(match_positions))
        .withColumn("best", expr(best_passage))
        .selectExpr(
            *DOCUMENT_KEY,
            "first + best.opening AS start",
            "first + best.opening - best.brevity + shingle_words AS end",
            "license",
            "best.n_found / size(shingles) AS containment",
            "best.n_found",
        )
    )


def _select_best_matches(
    scored: DataFrame, min_containment: float, max_distance: int
) -> DataFrame:
    """Collect each document's verified `matches`, dropping any mostly overlapped by a better one."""
    is_verified = col("containment") >= min_containment
    window = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start")
        .rangeBetween(-max_distance, max_distance)
    )
    nearby_matches = collect_list(
        when(is_verified, struct("start", "end", "n_found"))
    ).over(window)
    is_suppressed = expr(
        "exists(rivals, rival -> rival.n_found > n_found AND "
        "2 * (least(end, rival.end) - greatest(start, rival.start)) > end - start)"
    )
    match = when(
        is_verified & ~is_suppressed, struct("start", "end", "license", "containment")
    )
    return (
        scored.distinct()
        .withColumn("rivals", nearby_matches)
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
