import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from churnmill.llm.trigrams import build_index, build_trigram_query
from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def test_index_matches_brute_force_trigram_search(spark):
    rng, alphabet = random.Random(0), "ek_-^]&\n"
    trigrams = rng.sample(["".join(gram) for gram in product(alphabet, repeat=3)], 120)
    # Random text with two-, three- and four-byte UTF-8 characters. The Kelvin sign must not match ASCII K.
    random_texts = [
        "".join(rng.choices(alphabet + "EKéK😀", k=rng.randrange(14)))
        for _ in range(1_500)
    ]
    texts = [*EDGE_CASE_TEXTS, *trigrams, *random_texts]
    lowercase_texts = [(text or "").encode().lower().decode() for text in texts]
    expected = [
        (gram, doc_id)
        for doc_id, text in enumerate(lowercase_texts)
        for gram in trigrams
        if gram in text
    ]
    assert sorted(
        collect_tuples(build_index(documents(spark, texts), col("doc_id"), trigrams))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("password", {"ssw", "swo", "wor"}),
        ("secret|sk_live", {"sec", "ecr", "cre", "sk_", "k_l", "_li"}),
        (r"note\d+zeta", {"not", "zet"}),
    ],
)
def test_pruned_query_keeps_trigrams_around_rarest_character_of_each_literal(
    pattern, expected
):
    assert build_trigram_query(pattern).thinned().trigrams() == expected
