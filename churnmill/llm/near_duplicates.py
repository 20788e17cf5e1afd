"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch every text with one hash function. Collapse texts with identical shingle sets into one representative.
2. Build an inverted index of sketch values with prefix filtering. A document is indexed only under its rarer values,
   some of which any similar document must share, so a line found in a third of the corpus creates no long posting list.
3. Compare each document with one *leader*, the most typical member of its longest posting list. This connects a
   cluster of near duplicates of any size with one comparison per member.
4. Resolve exactly the posting lists that still span multiple components. For a document outside a list's largest
   component, first count the shingles it shares with any other component. This bounds the size of a match and prunes
   the many documents that only share a passage. Compare the rest with the followers of the leaders in their lists.

Each comparison uses the union-sketch estimate as a filter, then verifies the Jaccard index on the full sets.
No step materialises all pairs of a posting list, and no task holds more than one follower block and one probe block.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnmill.llm.batches import with_computed_columns
from churnmill.llm.components import connected_components
from churnmill.llm.sketches import SimilaritySettings
from churnmill.llm.tables import Store, broadcast_if_small, store, working_tables
from churnmill.operators.joins import lookup_join

# Approximate block size. Blocks hold fewer documents if these have more than `TYPICAL_SHINGLE_COUNT` shingles each.
DOCUMENTS_PER_BLOCK = 256
TYPICAL_SHINGLE_COUNT = 4_000
# Index enough values that similar documents share this many posting lists. Chance collisions share fewer.
MIN_SHARED_POSTING_LISTS = 3


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    Similar documents form connected components. `component_id` is the smallest id in the component, and `kept` is true
    for the document with that id. Words are split on ASCII whitespace, with A-Z lowercased.

    A text that is null or has no words matches nothing. The same applies to a row with a null id, which gets a null
    component and is kept. Rows that share an id count as one document, matched through any of its texts. Other
    columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    with working_tables(documents.sparkSession) as keep:
        schema = "n_shingles bigint, fingerprint binary, sketch array<bigint>"
        sketches = keep(
            with_computed_columns(texts, ["text"], similarity.sketch, schema).drop(
                "text"
            ),
            bulk=True,
        )
        distinct_sketches, exact_edges = _collapse_exact_duplicates(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), keep
        )
        postings = keep(_build_postings(distinct_sketches, similarity, keep))
        candidates = keep(_choose_leaders(postings, keep))

        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
        shingle_sets = keep(
            with_computed_columns(
                candidate_texts,
                ["text"],
                similarity.full_sets,
                "shingles array<bigint>",
            ).drop("text")
        )
        followers = candidates.filter("doc_id != leader").withColumn(
            "component", col("doc_id")
        )
        leaders = followers.selectExpr(
            "leader", "leader AS doc_id", "leader AS component", "1D AS weight"
        ).distinct()
        clusters = connected_components(
            _find_similar_pairs(
                leaders, followers, shingle_sets, similarity, block_documents, keep
            ),
            keep,
        )

        unresolved = keep(
            _find_unresolved_postings(postings, candidates, clusters, keep)
        )
        eligible = keep(
            _filter_link_candidates(unresolved, shingle_sets, similarity, keep)
        )
        remaining_edges = _find_similar_pairs(
            keep(_visits(unresolved, eligible, keep)),
            eligible,
            shingle_sets,
            similarity,
            block_documents,
            keep,
        )

        components = connected_components(
            exact_edges.union(clusters).union(remaining_edges), keep
        )
        labelled = lookup_join(
            sketches.select("doc_id", "n_shingles"), components, ["doc_id"]
        )
        result = store(
            labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
        )
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts last. All rows with a null id are kept.
    """
    labelled = find_near_duplicates(documents, similarity).filter("doc_id IS NOT NULL")
    by_id = labelled.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = store(by_id.filter("NOT kept OR n_rows > 1"))
    unique_rows = documents.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        max_by(struct("*"), struct("text")).alias("row")
    )
    return unique_rows.unionByName(deduplicated.select("row.*"))


def _collapse_exact_duplicates(
    sketches: DataFrame, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct shingle set, keyed by its smallest id, and edges from its duplicates to that id."""
    distinct_sketches = keep(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            first("n_shingles").alias("n_shingles"),
            first("sketch").alias("sketch"),
        )
    )
    duplicated = distinct_sketches.filter("n_rows > 1").select(
        "fingerprint", col("doc_id").alias("other_id")
    )
    edges = lookup_join(
        sketches.select("doc_id", "fingerprint"), duplicated, ["fingerprint"], "inner"
    )
    return distinct_sketches.select("doc_id", "n_shingles", "sketch"), edges.select(
        "doc_id", "other_id"
    )


def _build_postings(
    sketches: DataFrame, similarity: SimilaritySettings, keep: Store
) -> DataFrame:
    """Build the inverted index: one row per `value` and `doc_id`, with document statistics.

    Prefix filtering: if two sketches share `needed` values, the rarest `k` of those are not among the `needed - k`
    most frequent values of either. Those frequent values are omitted, as are values unique to one document.
    """
    values = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    frequencies = keep(
        values.groupBy("value")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_values = lookup_join(values, frequencies, ["value"], "inner")
    by_document = shared_values.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("n_shingles").alias("fewest_shingles"),
        F.min(similarity.overlap_needed(col("n_shingles"))).alias("needed"),
        sort_array(collect_list(struct("frequency", "value")))["value"].alias("values"),
    )
    min_shared_lists = least("needed", lit(MIN_SHARED_POSTING_LISTS))
    n_unique_values = least("n_shingles", lit(similarity.sketch_size)) - F.size(
        "values"
    )
    return by_document.filter(F.size("values") >= col("needed")).select(
        "doc_id",
        "fewest_shingles",
        greatest(lit(1.0), col("n_shingles") / TYPICAL_SHINGLE_COUNT).alias("weight"),
        min_shared_lists.alias("meetings"),
        # Lowest for the documents with the fewest unshared values; the low bits break ties.
        (
            shiftleft(n_unique_values, 48) + shiftrightunsigned(xxhash64("doc_id"), 16)
        ).alias("oddness"),
        explode(
            F.slice("values", 1, F.size("values") - col("needed") + min_shared_lists)
        ).alias("value"),
    )


def _choose_leaders(postings: DataFrame, keep: Store) -> DataFrame:
    """Return each document that shares a posting list with another, with the `leader` of its longest list."""
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"), min_by("doc_id", "oddness").alias("leader")
    )
    shared_postings = lookup_join(
        postings, keep(list_stats.filter("length > 1")), ["value"], "inner"
    )
    return shared_postings.groupBy("doc_id", "weight").agg(
        F.max(struct("length", "leader"))["leader"].alias("leader")
    )


def _find_unresolved_postings(
    postings: DataFrame, candidates: DataFrame, clusters: DataFrame, keep: Store
) -> DataFrame:
    """Return the postings of lists that span multiple components, with each document's `leader` and `component`.

    `standing` sorts components largest first. `is_outside` marks documents outside their list's largest component.
    """
    labelled = candidates.join(clusters, "doc_id", "left").withColumn(
        "component", coalesce("component_id", "doc_id")
    )
    component_sizes = keep(
        clusters.groupBy(col("component_id").alias("component")).count()
    )
    sort_key = struct((-coalesce("count", lit(0))).alias("size"), "component").alias(
        "standing"
    )
    ranked = lookup_join(labelled, component_sizes, ["component"]).select(
        "doc_id", "leader", "component", sort_key
    )
    ranked_postings = keep(postings.drop("oddness").join(ranked, "doc_id"))
    list_stats = ranked_postings.groupBy("value").agg(
        F.min("standing").alias("largest"), F.max("standing").alias("smallest")
    )
    unresolved = lookup_join(
        ranked_postings,
        keep(list_stats.filter("largest != smallest").drop("smallest")),
        ["value"],
        "inner",
    )
    return unresolved.withColumn("is_outside", col("standing") != col("largest")).drop(
        "largest"
    )


def _filter_link_candidates(
    unsettled: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    keep: Store,
) -> DataFrame:
    """Return unresolved documents that may still match. For `is_outsider` rows, `reach` caps a match's shingle count."""
    by_document = unsettled.groupBy("doc_id", "leader", "component", "weight")
    documents = keep(by_document.agg(bool_or("is_outside").alias("is_outsider")))
    shingles = shingle_sets.join(broadcast_if_small(documents), "doc_id").select(
        "doc_id",
        "component",
        "is_outsider",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = lookup_join(
        shingles.filter("is_outsider"),
        keep(shingle_flags.filter("is_shared")),
        ["shingle"],
        "left_semi",
    )
    n_shared, size = col("count"), col("size")
    eligible = (
        shared_shingles.groupBy("doc_id", "size")
        .count()
        .filter(similarity.holds(n_shared, size, n_shared))
    )
    size_bounds = eligible.groupBy("doc_id").agg(
        F.max(similarity.largest_partner(n_shared, size)).alias("reach")
    )
    return documents.join(size_bounds, "doc_id", "left").filter(
        "NOT is_outsider OR reach IS NOT NULL"
    )


def _visits(unsettled: DataFrame, hopeful: DataFrame, keep: Store) -> DataFrame:
    """Pair each `is_outside` document with every `leader` whose followers share enough lists with it and may match."""
    eligible_postings = keep(
        unsettled.join(broadcast_if_small(hopeful.select("doc_id", "reach")), "doc_id")
    )
    follower_stats = eligible_postings.groupBy("value", "leader").agg(
        F.min("standing").alias("best_standing"),
        F.min("fewest_shingles").alias("shortest"),
    )
    pairs = lookup_join(
        eligible_postings.filter("is_outside").drop("leader"),
        keep(follower_stats),
        ["value"],
        "inner",
    )
    eligible_pairs = pairs.filter("best_standing < standing AND shortest <= reach")
    return (
        eligible_pairs.groupBy("leader", "doc_id", "component", "weight", "meetings")
        .count()
        .filter("count >= meetings")
    )


def _find_similar_pairs(
    probes: DataFrame,
    followers: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    block_documents: int,
    keep: Store,
) -> DataFrame:
    """Return edges connecting the components of each `leader`'s probe documents to those of its similar followers.

    Both sides are hash-partitioned into blocks, and each (probe block, follower block) pair is a separate group.
    """
    columns = ["leader", "doc_id", "component", "weight"]
    is_probe = col("is_visitor")
    combined = probes.select(*columns, lit(True).alias("is_visitor")).union(
        followers.select(*columns, lit(False))
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / block_documents)

    block_counts = combined.groupBy("leader").agg(
        count_blocks(is_probe), count_blocks(~is_probe)
    )
    block_counts = keep(block_counts.toDF("leader", "visiting", "hosting").dropna())
    n_probe_blocks = col("visiting")
    n_follower_blocks = col("hosting")
    block_id = pmod(
        xxhash64("doc_id"), when(is_probe, n_probe_blocks).otherwise(n_follower_blocks)
    )
    pair_ids = when(
        is_probe,
        sequence(block_id * n_follower_blocks, (block_id + 1) * n_follower_blocks - 1),
    )
    pair_ids = pair_ids.otherwise(
        sequence(block_id, n_probe_blocks * n_follower_blocks - 1, n_follower_blocks)
    )
    assignments = lookup_join(combined, block_counts, ["leader"], "inner").withColumn(
        "meetings", pair_ids
    )
    block_rows = assignments.join(
        shingle_sets.filter(F.size("shingles") > 0), "doc_id"
    ).select(
        "leader",
        explode("meetings").alias("meeting"),
        "is_visitor",
        "component",
        "shingles",
    )

    def find_edges(rows: pa.Table) -> pa.Table:
        return similarity.link_block(rows)

    return block_rows.groupBy("leader", "meeting").applyInArrow(
        find_edges, "doc_id bigint, other_id bigint"
    )
