import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmill.llm import decontamination
from churnmill.llm.alignment import align
from churnmill.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from churnmill.llm.queries import benchmark_leaks
from churnmill.llm.tables import SCHEMAS, read_table
from tests.helpers import make_df, collect_records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(database=None, deadline=None)
def test_alignment_score_matches_smith_waterman_reference(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == reference_alignment_score(
        item, passage
    )
    assert (
        not alignment
        or reference_alignment_score(item, passage[alignment.start : alignment.end])
        == alignment.score
    )


def test_flags_exactly_the_corpus_documents_containing_benchmark_items(spark, extract):
    def normalize(text):
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalize(text)
        for (text,) in collect_tuples(read_table(spark, extract, "benchmark"), "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in collect_tuples(
            read_table(spark, extract, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_tuples(benchmark_leaks(spark, extract), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)


def test_flags_near_duplicates_and_ignores_incidental_overlap(spark, either_plan):
    question = generate_text("question", 40)
    essay = generate_text("essay", 300)
    common_prefix = "which of the following is true"
    items = [
        (1, question),
        (0, question.upper()),
        (2, essay),
        (None, generate_text("other", 12)),
        (3, None),
        (4, "ka ke"),
    ]
    items += [
        (item_id, f"{common_prefix} {generate_text(item_id, 20)}")
        for item_id in range(10, 30)
    ]
    words = question.split()
    contaminated_texts = [
        question,
        ", ".join(words).title(),
        replace_words(question, range(2, 40, 5)),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(f"{word} um" if i % 5 == 0 else word for i, word in enumerate(words)),
        " ".join(essay.split()[100:140]),
        f"{generate_text('other', 12)} {generate_text('between', 2_000)} {replace_words(question, [9])}",
    ]
    clean_texts = [" ".join(words[:10]), " ".join(reversed(words)), common_prefix]
    clean_texts += [generate_text(("clean", i), 200) for i in range(30)]
    texts = [
        f"{generate_text(('before', i), 1_000)} {text} after"
        for i, text in enumerate([*contaminated_texts, *clean_texts])
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        "item_id",
        "document_key",
        "contaminated",
    )

    results = collect_records(
        flag_contaminated(docs_df, make_df(spark, SCHEMAS["benchmark"], items)).orderBy(
            "doc_id"
        )
    )
    assert [row["item_id"] for row in results if row["contaminated"]] == [
        0,
        0,
        0,
        0,
        0,
        2,
        None,
    ]
    assert [row["n_items"] for row in results] == [1] * 6 + [2] + [0] * (
        len(clean_texts) + len(EDGE_CASE_TEXTS)
    )
    assert [
        results[0][column] for column in ("similarity", "start_word", "end_word")
    ] == [1.0, 1_000, 1_040]
    assert results[2]["similarity"] == (2 * 32 - 8) / 80


def test_retains_seeds_of_item_contained_in_most_documents(spark):
    question = generate_text("question", 30)
    clean_text = generate_text("clean", 30)
    rows = [
        *((i, f"{question} {i}") for i in range(300)),
        (None, question),
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, question)])
    clean_df = drop_contaminated(
        make_df(spark, SCHEMAS["documents"], rows), benchmark_df
    )
    assert collect_tuples(clean_df, "doc_id", "text") == [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
    ]


@pytest.mark.parametrize("n_others", [0, 5_000])
def test_finds_match_with_only_a_common_trigram_intact_regardless_of_corpus_size(
    spark, n_others
):
    item = "one of the " + " ".join(f"term{i}" for i in range(27))
    clean_texts = [
        f"one {generate_text(i, 45)} of these and the" for i in range(n_others)
    ]
    docs_df = documents(spark, [replace_words(item, range(3, 30, 3)), *clean_texts])
    matches_df = find_benchmark_matches(
        docs_df, make_df(spark, SCHEMAS["benchmark"], [(1, item)])
    )
    assert collect_tuples(matches_df, "item_id", "similarity") == [
        (1, (2 * 21 - 9) / 60)
    ]


def test_splits_full_benchmark_dump_into_short_passages_and_matches_every_item(
    spark, monkeypatch
):
    items = [generate_text(("item", i), 20) for i in range(300)]
    max_passage_lengths = []
    original_passages = decontamination._passages

    def passages_spy(*args):
        passages_df = original_passages(*args)
        max_passage_lengths.append(
            passages_df.selectExpr("max(size(words))").first()[0]
        )
        return passages_df

    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    matches_df = find_benchmark_matches(
        documents(spark, ["\n".join(items)]),
        make_df(spark, SCHEMAS["benchmark"], enumerate(items)),
    )
    assert collect_tuples(matches_df, "item_id", "similarity", "start_word") == [
        (i, 1.0, 20 * i) for i in range(300)
    ]
    assert max_passage_lengths[0] <= 3 * MatchSettings().reach(20)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contaminated(
        documents(spark, ["some words", None]), make_df(spark, SCHEMAS["benchmark"], [])
    )
    assert collect_tuples(result_df, "contaminated", "similarity") == [(False, 0.0)] * 2
