"""Extract the main text of web pages by removing boilerplate that repeats within each host.

1. Parse each page into text blocks and drop those that the markup identifies as boilerplate. Adverts and reader
   comments differ from page to page, so repetition alone cannot detect them.
2. Concatenate the token streams of a host's pages and use a suffix array to find long substrings shared by many
   distinct pages. Blocks covered by these substrings form the host's template.
3. Join the remaining blocks into the output text. If there is no ``article`` element, keep only the blocks in the
   headline's container element.

Large hosts are sharded by content hash, with one suffix array per shard, so every page is indexed and no task holds
more than one shard. Counts are summed across shards before thresholds are applied. Only hashed tokens are shuffled;
pages are parsed a second time in their original partitions, with their host's template attached.

A long shingle (token n-gram, column `run`) that appears on a small fraction of a large host's pages may occur only
once per shard. Its anchor, or minimizer, is the minimum hash of its short shingles, and is therefore always emitted as
a four-byte value. An extra pass computes exact counts for long shingles with a frequent anchor. Consecutive shingles
with the same anchor form a segment (column `piece`). Pages are joined only to segments, and each segment is exploded
into shingles once, regardless of how many pages contain it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    when,
    xxhash64,
)

from churnmill.llm import words as W
from churnmill.llm.batches import (
    Columns,
    list_array,
    map_slices,
    lengths_to_offsets,
    with_computed_columns,
)
from churnmill.llm.bloom import build_filter, may_contain
from churnmill.llm.html_blocks import (
    Block,
    ElementFactory,
    Region,
    parse_blocks,
    make_cached_element_factory,
)
from churnmill.llm.suffix_array import count_pages_per_ngram
from churnmill.llm.tables import (
    Store,
    broadcast_if_small,
    join_stored,
    store,
    with_hash_arrays,
    working_tables,
)
from churnmill.operators.joins import lookup_join

URL_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,253})"
# Minimum word count for a block to be classified as prose, provided it is not mostly links.
MIN_PROSE_WORDS = 10
# Sentinel shingle hash whose count is the host's total number of distinct pages.
TOTAL_PAGES_KEY = 0
# Shards with at least this many pages omit single-page shingles, except anchors. For a shingle on 20% of the host's
# pages, the probability of being omitted is below one in ten million.
WELL_MIXED_PAGES = 96
# A host's counts are aggregated in one bucket per shard, capped at this value or at one bucket per `shard_bytes` of
# HTML, whichever is larger.
FEW_BUCKETS = 64
# Hash bits that identify an anchor within a bucket. A collision only adds candidates to the exact counting pass.
ANCHOR_BITS = 32


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for detecting a host's template from repeated shingles of `tokens` words and tags.

    A shingle must appear on at least `pages` distinct pages and on a fraction `share` of the host's pages. Inside an
    ``article`` element, where quotations and reprints also repeat, `article_pages` and `article_share` apply instead.
    Fractions use the host's page count plus two, so that small hosts do not reach them by chance. A block is removed
    if template shingles cover at least `coverage` of its tokens.

    Shingles of `long_tokens` tokens have no minimum fraction, inside or outside an article. They only need to appear
    on `long_pages` pages that are not near-duplicates. Unlike a reprint, such a page has at least as many unrepeated
    tokens as tokens in repeats below `article_share`.
    """

    tokens: int = 6
    pages: int = 3
    share: float = 0.2
    article_pages: int = 4
    article_share: float = 0.6
    coverage: float = 0.6
    shard_pages: int = 256
    shard_bytes: int = 16 << 20
    long_tokens: int = 12
    long_pages: int = 20


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return `page_id`, `url` and the extracted `text` for each row of `pages`. Blocks are joined by two newlines.

    The text is empty if `html` is null, empty or entirely boilerplate markup. Pages with identical blocks are counted
    once, so duplicate rows all keep their text. Pages without a host are not compared with other pages. Other columns
    are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        stream = _TokenStream(batch["text"])
        long_span_mask = stream.in_spans(batch["starts"], batch["ends"])
        template_masks, article_template_masks = (
            stream.covered(
                long_span_mask | stream.in_runs(batch[name], settings.tokens),
                settings.coverage,
            )
            for name in ("runs", "article_runs")
        )
        return {
            "text": list(
                map(
                    _extract_page_text,
                    stream.pages,
                    template_masks,
                    article_template_masks,
                )
            )
        }

    with working_tables(pages.sparkSession) as keep:
        counts = _count_shingles(pages, settings, keep)
        host_shingles = _select_host_wide_shingles(counts, settings)
        page_spans = _find_long_repeated_spans(pages, counts, settings, keep)
    span_cols = {"starts": col("start"), "ends": col("end")}
    shingle_cols = {
        "runs": col("run"),
        "article_runs": when(col("in_articles"), col("run")),
    }
    enriched = with_hash_arrays(
        pages.select("page_id", "url", "html"), _page_key(), page_spans, span_cols
    )
    enriched = with_hash_arrays(enriched, _host(), host_shingles, shingle_cols)
    extracted = with_computed_columns(
        enriched,
        [col("html").alias("text"), *span_cols, *shingle_cols],
        extract_batch,
        "text string",
    )
    return extracted.select("page_id", "url", "text")


def find_template_shingles(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return one row per `host` and template shingle hash (`run`), with `n_pages` and an `in_articles` flag.

    The flag marks shingles that also count as template inside articles. The number of shingles per host is bounded by
    its mean number of tokens per page divided by `settings.share`.
    """
    with working_tables(pages.sparkSession) as keep:
        return _select_host_wide_shingles(
            _count_shingles(pages, settings, keep), settings
        )


def extract_content_blocks(
    html: str, element_factory: ElementFactory | None = None
) -> list[Block]:
    """Parse a page and return the blocks that its markup does not identify as boilerplate."""
    blocks = parse_blocks(html, element_factory)
    # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
    has_unwrapped_content = any(
        block.furniture == 0 and (block.region or _is_prose(block)) for block in blocks
    )
    level = (
        0
        if has_unwrapped_content
        else min((b.furniture for b in blocks if b.region or b.tag == "h1"), default=0)
    )
    if not any(block.furniture == level and _is_prose(block) for block in blocks):
        level = 0
    blocks = _select_blocks(
        blocks,
        [
            block.furniture == level and not _is_navigation_block(block)
            for block in blocks
        ],
    )

    # Use a marked region only if it contains the headline or over a third of the text; otherwise it may be a teaser.
    for region in (Region.ARTICLE, Region.MAIN):
        region_blocks = _select_blocks(
            blocks, [block.region >= region for block in blocks]
        )
        if any(block.tag == "h1" for block in region_blocks) or 3 * _total_text_length(
            region_blocks
        ) > _total_text_length(blocks):
            return region_blocks
    return blocks


def _count_shingles(
    pages: DataFrame, settings: TemplateSettings, keep: Store
) -> DataFrame:
    """Return `n_pages` for each `host` and repeated shingle (`run`), with the host's `host_pages` and `buckets`.

    In rows where `is_anchor` is true, `run` is instead the key of an anchor that may appear on at least
    `settings.long_pages` pages.
    """
    pages_with_host = pages.select(
        _host().alias("host"), col("html").alias("text")
    ).filter("host != ''")
    n_shards_by_size = ceil(F.sum(octet_length("text")) / settings.shard_bytes)
    n_shards = greatest(ceil(count("*") / settings.shard_pages), n_shards_by_size)
    n_buckets = greatest(least(n_shards, lit(FEW_BUCKETS)), n_shards_by_size)

    sharded_hosts = keep(
        pages_with_host.groupBy("host")
        .agg(n_shards.alias("shards"), n_buckets.alias("buckets"))
        .filter("shards > 1")
    )
    tokenized = map_slices(
        pages_with_host,
        _tokenize_distinct_pages,
        "host string, content bigint, tokens array<int>",
    )
    sharded = tokenized.join(broadcast_if_small(sharded_hosts), "host", "left")
    sharded = sharded.withColumn("shard", pmod("content", "shards")).repartition(
        "host", "shard"
    )
    by_shard = sharded.distinct().groupBy("host", "shard")
    summaries = by_shard.applyInArrow(
        lambda shard: _summarize_shard(shard, settings),
        "host string, buckets bigint, bucket bigint, runs array<bigint>, counts array<bigint>, anchors array<int>",
    )
    by_bucket = summaries.withColumn("salt", xxhash64("host")).groupBy("host", "bucket")
    schema = (
        "host string, buckets bigint, run bigint, n_pages bigint, is_anchor boolean"
    )
    counts = keep(
        by_bucket.applyInArrow(
            lambda bucket: _merge_shard_summaries(bucket, settings), schema
        )
    )

    is_total = (col("run") == TOTAL_PAGES_KEY) & ~col("is_anchor")
    host_sizes = counts.filter(is_total).select(
        "host", col("n_pages").alias("host_pages")
    )
    return lookup_join(counts.filter(~is_total), host_sizes, ["host"])


def _summarize_shard(shard: pa.Table, settings: TemplateSettings) -> pa.Table:
    """Count a shard's shingles and anchors with a suffix array, returning one row per bucket.

    Emitting one row per anchor would triple the anchors' size. Each anchor is listed once per page, capped at
    `settings.long_pages`, at which point it is frequent regardless of the other shards.
    """
    tokens = pc.list_flatten(shard["tokens"]).to_numpy()
    starts, counts = count_pages_per_ngram(
        tokens, pc.list_value_length(shard["tokens"]).to_numpy(), settings.tokens
    )
    is_whole_host = shard["shards"].null_count > 0
    n_buckets = shard["buckets"][0].as_py() or 1
    shingles = _hash_shingles(tokens, settings.tokens)[starts]

    anchor_mask = pc.is_in(
        shingles, pa.array(_compute_anchors(tokens, settings))
    ).to_numpy(zero_copy_only=False)
    anchor_mask &= counts >= (settings.long_pages if is_whole_host else 1)
    anchors = np.sort(
        np.repeat(
            _to_bucketed_hashes(shingles[anchor_mask], n_buckets),
            np.minimum(counts[anchor_mask], settings.long_pages),
        )
    )

    shingle_mask = counts >= (
        settings.pages if is_whole_host else 2 if len(shard) >= WELL_MIXED_PAGES else 1
    )
    shingles = np.append(shingles[shingle_mask], TOTAL_PAGES_KEY)
    counts = np.append(counts[shingle_mask], len(shard))
    keys = _to_bucketed_hashes(shingles, n_buckets)
    order = np.argsort(keys)
    n_shingles, n_anchors = (
        np.bincount(values >> ANCHOR_BITS, minlength=n_buckets)
        for values in (keys, anchors)
    )
    summaries = {
        "host": pa.repeat(shard["host"][0], n_buckets),
        "buckets": np.full(n_buckets, n_buckets),
        "bucket": np.arange(n_buckets),
        "runs": list_array(shingles[order], n_shingles),
        "counts": list_array(counts[order], n_shingles),
        "anchors": list_array(
            (anchors % (1 << ANCHOR_BITS)).astype(np.int32), n_anchors
        ),
    }
    # The page total is not needed for a host with no repeated shingles.
    return pa.table(summaries).filter(
        n_shingles + n_anchors > (1 if is_whole_host else 0)
    )


def _merge_shard_summaries(summaries: pa.Table, settings: TemplateSettings) -> pa.Table:
    """Aggregate one bucket's shard summaries and return its repeated shingles and frequent anchors."""
    shingles, counts, anchors = (
        pc.list_flatten(summaries[name]).to_numpy()
        for name in ("runs", "counts", "anchors")
    )
    shingles, inverse_indices = np.unique(shingles, return_inverse=True)
    counts = np.bincount(inverse_indices, counts).astype(np.int64)
    anchors, anchor_counts = np.unique(anchors.view(np.uint32), return_counts=True)
    is_repeated = counts >= settings.pages
    is_frequent = anchor_counts >= settings.long_pages
    anchor_keys = anchors[is_frequent].astype(np.int64) + (
        summaries["bucket"][0].as_py() << ANCHOR_BITS
    )
    hashes = np.append(
        shingles[is_repeated], _salt_hashes(anchor_keys, summaries["salt"][0].as_py())
    )
    return pa.table(
        {
            "host": pa.repeat(summaries["host"][0], len(hashes)),
            "buckets": pa.repeat(summaries["buckets"][0], len(hashes)),
            "run": hashes,
            "n_pages": np.append(counts[is_repeated], anchor_counts[is_frequent]),
            "is_anchor": np.arange(len(hashes)) >= is_repeated.sum(),
        }
    )


def _meets_page_threshold(n_pages: int, share: float) -> Column:
    return col("n_pages") >= greatest(lit(n_pages), share * (col("host_pages") + 2))


def _select_host_wide_shingles(
    counts: DataFrame, settings: TemplateSettings
) -> DataFrame:
    shingles = counts.filter(
        ~col("is_anchor") & _meets_page_threshold(settings.pages, settings.share)
    )
    in_articles = _meets_page_threshold(settings.article_pages, settings.article_share)
    return store(
        shingles.select("host", "run", "n_pages", in_articles.alias("in_articles"))
    )


def _find_long_repeated_spans(
    pages: DataFrame, counts: DataFrame, settings: TemplateSettings, keep: Store
) -> DataFrame:
    """Return the token spans of each `page` that are covered by its host's frequent long shingles.

    Near-duplicate pages do not count towards a shingle's frequency. Overlapping shingles are merged into one span,
    whose `start` and `end` may be in different rows.
    """
    anchors = keep(counts.filter("is_anchor"))
    width = settings.long_tokens
    if anchors.isEmpty():
        return store(
            anchors.select(
                *(col("run").alias(name) for name in ("page", "start", "end"))
            )
        )
    occurrences = keep(_find_segment_occurrences(pages, anchors, settings, keep))

    # A page contributes to a shingle through only one segment, so page counts and votes can be summed over segments.
    segments = occurrences.groupBy("piece", "host_pages").agg(
        count_distinct(when(col("is_first"), col("content"))).alias("n_pages"),
        any_value("runs", True).alias("runs"),
    )
    segment_shingles = keep(
        segments.select(
            "piece", "host_pages", "n_pages", posexplode("runs").alias("offset", "run")
        )
    )
    totals = segment_shingles.groupBy("run", "host_pages").agg(
        F.sum("n_pages").alias("n_pages")
    )
    is_shared = ~_meets_page_threshold(settings.article_pages, settings.article_share)
    totals = keep(
        totals.filter(col("n_pages") >= settings.long_pages).select(
            "run", is_shared.alias("is_shared")
        )
    )
    repeated = keep(
        join_stored(segment_shingles.select("piece", "offset", "run"), totals, ["run"])
    )

    with_support = join_stored(
        repeated,
        keep(_count_segment_support(occurrences, repeated, width, keep)),
        ["piece"],
    )
    shingle_support = with_support.groupBy("run").agg(F.sum("votes").alias("votes"))
    frequent = join_stored(
        repeated,
        keep(shingle_support.filter(col("votes") >= settings.long_pages)),
        ["run"],
    )
    segment_bounds = keep(
        frequent.groupBy("piece").agg(
            F.min("offset").alias("first"), F.max("offset").alias("last")
        )
    )

    start = col("place") + col("first")
    end = col("place") + col("last") + width
    spans = (
        join_stored(occurrences, segment_bounds, ["piece"])
        .select("page", start.alias("start"), end.alias("end"))
        .distinct()
    )
    page_window = Window.partitionBy("page").orderBy("start")
    return store(
        spans.select(
            "page",
            when(lag("end").over(page_window) >= col("start"), None)
            .otherwise(col("start"))
            .alias("start"),
            when(lead("start").over(page_window) <= col("end"), None)
            .otherwise(col("end"))
            .alias("end"),
        ).dropna(how="all", subset=["start", "end"])
    )


def _find_segment_occurrences(
    pages: DataFrame, anchors: DataFrame, settings: TemplateSettings, keep: Store
) -> DataFrame:
    """Return the `page` and token offset (`place`) of each segment (`piece`) whose anchor may be frequent.

    Hashes are salted by host. A segment's shingles (`runs`) all overlap, and are populated only in its first row of
    each slice. `is_first` is true if none of them occurs earlier in the page; otherwise all of them do.
    """
    bloom_filter = build_filter(anchors, "run")
    width = settings.long_tokens
    hosts = keep(
        anchors.select(
            "host", "host_pages", "buckets", xxhash64("host").alias("salt")
        ).distinct()
    )

    def find_segments(batch: pa.RecordBatch) -> Columns:
        stream = _TokenStream(batch["text"])
        salts = batch["salt"].to_numpy()
        page_indices = np.repeat(np.arange(len(batch)), stream.lengths)
        anchor_keys = _to_bucketed_hashes(
            _compute_anchors(stream.tokens, settings),
            batch["buckets"].to_numpy()[page_indices],
        )
        hits = np.flatnonzero(
            stream.fits(width)
            & may_contain(
                bloom_filter.value, _salt_hashes(anchor_keys, salts[page_indices])
            )
        )
        shingles = _salt_hashes(
            _hash_shingles(stream.tokens, width)[hits], salts[page_indices[hits]]
        )
        is_first = np.zeros(len(hits), bool)
        is_first[np.unique(shingles + page_indices[hits], return_index=True)[1]] = True
        starts, lengths = _pieces(
            hits, [page_indices[hits], anchor_keys[hits], is_first], width
        )
        segments = W.hash_runs(shingles.view(np.uint64), lengths).view(np.int64)
        rows = page_indices[hits[starts]]
        is_duplicate = np.ones(len(segments), bool)
        is_duplicate[np.unique(segments, return_index=True)[1]] = False
        return {
            "page": batch["page"].take(rows),
            "host_pages": batch["host_pages"].take(rows),
            "content": _salt_hashes(stream.contents(), salts)[rows],
            "n_tokens": stream.lengths[rows],
            "place": hits[starts] - lengths_to_offsets(stream.lengths)[rows],
            "piece": segments,
            "is_first": is_first[starts],
            "runs": list_array(shingles, lengths).take(
                pa.array(np.arange(len(segments)), mask=is_duplicate)
            ),
        }

    pages_with_host = pages.select(
        _host().alias("host"), _page_key().alias("page"), col("html").alias("text")
    )
    return map_slices(
        join_stored(pages_with_host, hosts, ["host"]),
        lambda batches: map(find_segments, batches),
        "page bigint, host_pages bigint, content bigint, n_tokens bigint, place bigint, piece bigint, "
        "is_first boolean, runs array<bigint>",
    )


def _count_segment_support(
    occurrences: DataFrame, repeated: DataFrame, width: int, keep: Store
) -> DataFrame:
    """Count the distinct pages (`votes`) that contain each segment (`piece`), excluding near-duplicates.

    A page counts if it has at least as many unrepeated tokens as shared ones. Each repeated shingle accounts for the
    tokens up to the next one, a distance that depends on the page only for a segment's last shingle.
    """
    gap = lead("offset").over(Window.partitionBy("piece").orderBy("offset")) - col(
        "offset"
    )
    with_gaps = repeated.withColumn("shared", when(col("is_shared"), gap))
    segments = with_gaps.groupBy("piece").agg(
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        coalesce(F.sum("shared"), lit(0)).alias("shared"),
        max_by("is_shared", "offset").alias("ends_shared"),
    )
    page_segments = join_stored(
        occurrences.drop("page", "host_pages", "runs"), keep(segments), ["piece"]
    ).distinct()

    page_window = Window.partitionBy("content")
    first = col("place") + col("first")
    last = col("place") + col("last")
    with_tail = page_segments.withColumn(
        "tail", least(lead(first).over(page_window.orderBy("place")) - last, lit(width))
    )
    n_unrepeated = col("n_tokens") - F.sum(last - first + col("tail")).over(page_window)
    n_shared = F.sum(
        col("shared") + when(col("ends_shared"), col("tail")).otherwise(0)
    ).over(page_window)
    eligible = with_tail.withColumn("unlike", n_unrepeated >= n_shared).filter(
        col("unlike") & col("is_first")
    )
    return eligible.groupBy("piece").agg(count("*").alias("votes"))


class _TokenStream:
    """The content blocks of a batch of pages, with their words and tags as a sequence of 32-bit hashes."""

    def __init__(self, html_pages: pa.Array) -> None:
        element_factory = make_cached_element_factory()
        self.pages = [
            extract_content_blocks(html or "", element_factory)
            for html in html_pages.to_pylist()
        ]
        tagged_blocks = [
            f"<{block.tag}> {block.text} </{block.tag}>"
            for page in self.pages
            for block in page
        ]
        words = W.split_words(pa.array([*tagged_blocks, ""]), W.CASE_SENSITIVE_TABLE)
        self.tokens = words.hashes.astype(np.int32)
        self._block_offsets, self._first_blocks = words.offsets[
            :-1
        ], lengths_to_offsets([len(page) for page in self.pages])
        self.lengths = np.diff(self._block_offsets[self._first_blocks])

    def contents(self) -> np.ndarray:
        """Return a content hash of each page's tokens."""
        return W.hash_runs(self.tokens.astype(np.uint64), self.lengths).view(np.int64)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a shingle of `width` tokens fits within its page."""
        return W.positions_in_runs(self.lengths) + width <= np.repeat(
            self.lengths, self.lengths
        )

    def in_runs(self, runs: pa.ListArray, width: int) -> np.ndarray:
        """Return a mask of the tokens covered by a shingle listed for their page in `runs`."""
        return W.window_coverage_mask(
            self.fits(width)
            & W.is_in_run_list(_hash_shingles(self.tokens, width), self.lengths, runs),
            width,
        )

    def in_spans(self, starts: pa.ListArray, ends: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens inside one of their page's spans. `starts` and `ends` need not be sorted."""
        offsets = lengths_to_offsets(self.lengths)
        deltas = np.zeros(len(self.tokens) + 1, np.int64)
        for positions, delta in ((starts, 1), (ends, -1)):
            page_offsets = np.repeat(
                offsets[:-1], pc.list_value_length(positions).fill_null(0).to_numpy()
            )
            np.add.at(deltas, page_offsets + positions.flatten().to_numpy(), delta)
        return np.cumsum(deltas[:-1]) > 0

    def covered(self, token_mask: np.ndarray, min_coverage: float) -> list[np.ndarray]:
        """Return a mask per page of the blocks with at least `min_coverage` of their tokens set in `token_mask`."""
        n_covered = W.sum_runs(token_mask, self._block_offsets)
        return np.split(
            n_covered >= min_coverage * np.diff(self._block_offsets),
            self._first_blocks[1:-1],
        )


def _host() -> Column:
    return lower(regexp_extract("url", URL_HOST_PATTERN, 1))


def _page_key() -> Column:
    return xxhash64(_host(), "html")


def _hash_shingles(tokens: np.ndarray, width: int) -> np.ndarray:
    return W.hash_windows(tokens.astype(np.uint64), width).view(np.int64)


def _compute_anchors(tokens: np.ndarray, settings: TemplateSettings) -> np.ndarray:
    """Return the minimum short-shingle hash within each long shingle. Adjacent shingles usually share an anchor."""
    anchors = _hash_shingles(tokens, settings.tokens)
    for _ in range(settings.long_tokens - settings.tokens):
        anchors[:-1] = np.minimum(anchors[:-1], anchors[1:])
    return anchors


def _to_bucketed_hashes(hashes: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Reduce each hash to a bucket index followed by `ANCHOR_BITS` low bits."""
    return hashes % (buckets << ANCHOR_BITS)


def _salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    return W.mix64((hashes + salts).view(np.uint64)).view(np.int64)


def _pieces(
    places: np.ndarray, group_keys: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each segment of at most `width` consecutive positions with equal keys."""
    is_start = np.ones(len(places), bool)
    is_start[1:] = np.any(
        [np.diff(places) > 1, *(key[1:] != key[:-1] for key in group_keys)], axis=0
    )
    starts = np.flatnonzero(
        W.positions_in_runs(np.diff(np.flatnonzero(is_start), append=len(places)))
        % width
        == 0
    )
    return starts, np.diff(starts, append=len(places))


def _tokenize_distinct_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Tokenize pages and deduplicate them within each slice, so heavily duplicated pages do not inflate the shuffle."""
    for batch in batches:
        stream = _TokenStream(batch["text"])
        content_hashes = stream.contents()
        unique_rows = np.unique(
            content_hashes + batch["host"].dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
        tokens = list_array(stream.tokens, stream.lengths)
        yield {
            "host": batch["host"].take(unique_rows),
            "content": content_hashes[unique_rows],
            "tokens": tokens.take(unique_rows),
        }


def _extract_page_text(
    page: Sequence[Block], repeated: np.ndarray, repeated_in_articles: np.ndarray
) -> str:
    in_article = [block.region == Region.ARTICLE for block in page]
    content_blocks = _select_blocks(
        page, ~np.where(in_article, repeated_in_articles, repeated)
    )
    if not all(in_article):
        content_blocks = _select_headline_container_blocks(content_blocks)
    elif 2 * _total_text_length(content_blocks) <= _total_text_length(page):
        # Treat a mostly repeated article as a reprint rather than a template, and keep all of it.
        content_blocks = page
    return "\n\n".join(block.text for block in content_blocks)


def _select_headline_container_blocks(blocks: Sequence[Block]) -> Sequence[Block]:
    """Return the blocks of the innermost element containing the headline and at least a third of the other text."""
    headline_indices = [
        index for index, block in enumerate(blocks) if block.tag == "h1"
    ]
    if len(headline_indices) != 1:
        return blocks
    start = headline_indices[0]
    end = headline_indices[0] + 1
    selected_length = 0
    body_length = _total_text_length(blocks) - len(blocks[start].text)
    depths = [-1, *(block.shared_depth for block in blocks[1:]), -1]
    while 3 * selected_length < body_length:
        depth = max(depths[start], depths[end])
        while depths[start] >= depth:
            start -= 1
            selected_length += len(blocks[start].text)
        while depths[end] >= depth:
            selected_length += len(blocks[end].text)
            end += 1
    return blocks[start:end]


def _select_blocks(blocks: Sequence[Block], mask: Sequence[bool]) -> list[Block]:
    """Filter blocks by `mask`, recomputing `shared_depth` between blocks that become adjacent."""
    selected, depth = [], None
    for block, is_selected in zip(blocks, mask):
        depth = block.shared_depth if depth is None else min(depth, block.shared_depth)
        if is_selected:
            selected.append(
                block
                if depth == block.shared_depth
                else block._replace(shared_depth=depth)
            )
            depth = None
    return selected


def _is_navigation_block(block: Block) -> bool:
    return block.mostly_links and block.region != Region.ARTICLE and block.tag != "h1"


def _is_prose(block: Block) -> bool:
    return not block.mostly_links and block.text.count(" ") + 1 >= MIN_PROSE_WORDS


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
