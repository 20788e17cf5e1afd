import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnmill.llm import near_duplicates
from churnmill.llm.components import connected_components
from churnmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from churnmill.llm.queries import near_duplicate_groups
from churnmill.llm.sketches import SimilaritySettings
from churnmill.llm.tables import SCHEMAS, read_table, store
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingles[doc_id] = (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 100 * n_shared >= 75 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    components = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def test_corpus_duplicate_groups_match_brute_force(spark, extract):
    expected = brute_force_deduplicate(
        collect_tuples(read_table(spark, extract, "documents"), "doc_id", "text")
    )
    assert collect_tuples(near_duplicate_groups(spark, extract)) == expected


def test_small_blocks_do_not_miss_pairs_near_threshold(spark, either_plan):
    rng = random.Random(1)
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 70)
    unique_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        # Variants with pairwise similarities on both sides of the threshold, plus a long transitive chain.
        *(
            replace_words(base_text, rng.sample(range(150), rng.randint(2, 4)), n)
            for n in range(120)
        ),
        *(
            replace_words(generate_text("chain", 120), range(0, 6 * n_edits, 6))
            for n_edits in range(0, 20, 2)
        ),
        # Documents that share a passage match only if they contain little other text.
        *(f"{passage} {generate_text(n, 3 * n)}" for n in range(25)),
        # Boundary cases: the first 75 and last 74 of the same 100 shingles, then 3 of 4 shingles.
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:79], unique_words[26:])
        ),
        "a b c d e f g h",
        "A B C D E F G",
    ]
    rng.shuffle(texts)
    docs_df = with_clashing_columns(
        documents(spark, texts), "sketch", "component_id", "kept"
    )
    assert collect_tuples(
        find_near_duplicates(docs_df, block_documents=16)
    ) == brute_force_deduplicate(enumerate(texts))


def test_deduplication_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    rows = [(None, a), (None, a), (2**63 - 1, a), (-(2**63), a), (-(2**63), a)]
    rows += [(5, b), (7, b), (7, c), (9, c), (11, None)]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            make_df(spark, SCHEMAS["documents"], rows), "kept", "n_rows"
        )
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (-(2**63), a),
        (5, b),
        (11, None),
        (None, a),
        (None, a),
    ]


def test_shared_passages_and_distant_variants_produce_no_block_probes(
    spark, monkeypatch
):
    passage = generate_text("passage", 100)
    base_text = generate_text("base", 150)
    texts = [
        *(f"{passage} {generate_text(n, 25)}" for n in range(150)),
        base_text,
        *(replace_words(base_text, [n], n) for n in range(150)),
        *(
            replace_words(base_text, range(5 + n % 20, 145, 25), f"far{n}")
            for n in range(150)
        ),
    ]
    probe_counts = []
    original_visits = near_duplicates._visits
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *args: probe_counts.append((probes_df := original_visits(*args)).count())
        or probes_df,
    )
    assert collect_tuples(
        find_near_duplicates(documents(spark, texts), block_documents=16)
    ) == brute_force_deduplicate(enumerate(texts))
    assert probe_counts == [0]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(0)
    similarity = SimilaritySettings()
    for n_shared in [750] * 300 + [150] * 300:
        hashes = rng.integers(-(2**63), 2**63, 1000)
        n_exclusive = (1000 - n_shared) // 2
        sketch = np.sort(hashes[n_exclusive:])[None, :64]
        candidates = similarity.likely_partners(
            np.sort(hashes[:-n_exclusive]), sketch, np.array([1000 - n_exclusive])
        )
        assert len(candidates) == (n_shared == 750)


def test_near_duplicate_block_yields_one_edge_per_duplicate():
    similarity = SimilaritySettings()
    base_text = generate_text("block", 400)
    shingle_columns = similarity.full_sets(
        pa.record_batch(
            {"text": [replace_words(base_text, [n]) for n in range(200)] * 2}
        )
    )
    block = pa.table(
        {
            **shingle_columns,
            "component": [*range(200)] * 2,
            "is_visitor": [True] * 200 + [False] * 200,
        }
    )
    assert similarity.link_block(block).num_rows == 199


@pytest.mark.parametrize("links_per_task", [0, 1_000])
def test_distributed_and_single_task_connected_components_match_reference(
    spark, links_per_task
):
    rng = random.Random(2)
    path = rng.sample(range(100, 124), 24)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(60, 90)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    edges += [(rng.randrange(10, 50), rng.randrange(10, 50)) for _ in range(25)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), store, links_per_task
    )
    expected = reference_connected_components(range(124), edges)
    assert collect_tuples(components_df) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]
