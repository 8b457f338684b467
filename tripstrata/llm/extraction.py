"""Extract the main text of web pages using per-host wrapper induction.

Wrapper inference is an aggregation by host. Each task aligns its input pages into one partial
wrapper per host, and the partial wrappers are merged in two stages. This spreads a skewed host
(e.g. one with a third of all pages) across all tasks without shuffling HTML. The wrappers are then
joined back to the pages, and `articles` extracts each page's text.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tripstrata.llm import wrappers
from tripstrata.llm.articles import WrappedPage
from tripstrata.llm.wrappers import Term
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.runtime.workspace import materialize

HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PARTIAL_SCHEMA = "host string, n_pages bigint, expression string, wrapper binary"
# Each task flushes its wrappers after processing this many terms to bound memory usage.
TERMS_PER_PARTIAL = 300_000
WRAPPER_CACHE_SIZE = 128
ROWS_PER_BATCH = 500
MERGE_SLICES = 256
PAGES_PER_SLICE = 2_000


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or an empty string if the URL is null or has no host."""
    return coalesce(regexp_extract(lower(url), HOST_PATTERN, 1), lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host by aligning all of its pages (`url`, `html`).

    Returns:
        `host`, `n_pages`, a human-readable regular `expression` and the serialized `wrapper`.
    """

    def aggregate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_by_host(
            (host, wrappers.parse_page(html, numbered=False)[0])
            for host, html in _iter_rows(batches)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_wrappers = (
            (host, wrappers.loads(data)) for host, data in _iter_rows(batches)
        )
        return _merge_by_host(sorted_wrappers, hosts_are_adjacent=True)

    def shuffle_and_merge(partials: DataFrame, salt: Column) -> DataFrame:
        salted = partials.withColumn("slice", salt).repartition("host", "slice")
        sorted_partials = salted.select("host", "wrapper").sortWithinPartitions(
            "host", "wrapper"
        )
        return sorted_partials.mapInArrow(merge_partials, PARTIAL_SCHEMA)

    host_pages = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "html != ''"
    )
    partials = host_pages.mapInArrow(aggregate_pages, PARTIAL_SCHEMA)
    return shuffle_and_merge(
        shuffle_and_merge(partials, spark_partition_id() % MERGE_SLICES), lit(0)
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Text blocks are joined with a single space in page order. Null or empty HTML and pages with only
    boilerplate produce empty text. Pages without a host share one wrapper, and pages with no
    matching wrapper are evaluated individually. Duplicate rows produce duplicate results, null IDs
    and URLs are passed through, and other columns are ignored.

    Args:
        host_wrappers: precomputed output of `infer_wrappers`. Inferred from `pages` by default.
    """
    if host_wrappers is None:
        host_wrappers = materialize(infer_wrappers(pages), "wrappers")
    # Salt the join key for large hosts to avoid skew when the wrappers are too large to broadcast.
    n_slices = ceil(col("n_pages") / PAGES_PER_SLICE).alias("n_slices")
    large_hosts = host_wrappers.select("host", n_slices).filter("n_slices > 1")
    salted_wrappers = host_wrappers.select(
        "host", explode(sequence(lit(0), n_slices - 1)).alias("slice"), "wrapper"
    )
    salt = pmod(xxhash64("page_id", "url"), coalesce("n_slices", lit(1)))
    joined = (
        pages.select("page_id", "url", "html", extract_host(col("url")).alias("host"))
        .join(broadcast_if_small(large_hosts), "host", "left")
        .withColumn("slice", salt)
        .join(broadcast_if_small(salted_wrappers), ["host", "slice"], "left")
        .select("page_id", "url", "html", "wrapper")
    )

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(WRAPPER_CACHE_SIZE)(
            lambda data: wrappers.loads(data) if data else Term("")
        )
        for batch in batches:
            rows = _iter_rows([batch.select(["html", "wrapper"])])
            texts = [
                WrappedPage(html or "", load_wrapper(wrapper)).main_text()
                for html, wrapper in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, "string")
            )

    return joined.mapInArrow(
        extract_text, pages.select("page_id", "url").schema.add("text", "string")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(*batch.slice(start, ROWS_PER_BATCH).to_pydict().values())


def _merge_by_host(
    partials: Iterable[tuple[str, Term]], hosts_are_adjacent: bool = False
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host, flushing periodically to bound memory usage.

    If the input is grouped by host, set `hosts_are_adjacent` to emit exactly one row per host.
    """
    by_host: dict[str, Term] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for chunk in batched(by_host.items(), ROWS_PER_BATCH):
            rows = [
                (host, w.n_pages, w.expression(), wrappers.dumps(w))
                for host, w in chunk
            ]
            column_names = ["host", "n_pages", "expression", "wrapper"]
            yield pa.record_batch(list(map(list, zip(*rows))), names=column_names)
        by_host.clear()

    n_terms = 0
    for host, wrapper in partials:
        n_terms += sum(1 for _ in wrapper.walk())
        if n_terms > TERMS_PER_PARTIAL:
            n_terms = 0
            pending_wrapper = by_host.pop(host, None) if hosts_are_adjacent else None
            yield from flush()
            if pending_wrapper:
                by_host[host] = wrappers.prune(pending_wrapper)
        by_host[host] = (
            wrappers.generalise(by_host[host], wrapper) if host in by_host else wrapper
        )
    yield from flush()
