from collections import Counter

import pytest

from churnmill.llm import tables
from churnmill.llm.quality import LineFrequencyLimits, apply_quality_rules
from churnmill.llm.queries import quality_verdicts
from churnmill.llm.tables import SCHEMAS, read_table
from tests.helpers import make_df, collect_records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_corpus_metrics_match_reference(spark, extract):
    rows = collect_tuples(read_table(spark, extract, "documents"), "doc_id", "text")
    assert collect_tuples(quality_verdicts(spark, extract), *METRIC_COLUMNS) == [
        reference_metrics(*row) for row in rows
    ]


def test_metrics_for_edge_cases_and_threshold_boundaries(spark):
    repeated_passage = generate_text("twice", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n<b> & $5 | #1 * 2%\n\n",
        *(generate_text(size, size) for size in (19, 20)),
        *(
            f"{repeated_passage} first {generate_text(size, size)} second {repeated_passage}"
            for size in (67, 68)
        ),
    ]
    result_df = apply_quality_rules(
        with_clashing_columns(documents(spark, texts), "n_words", "KEPT", "frequent")
    )
    assert collect_tuples(result_df, *METRIC_COLUMNS) == [
        reference_metrics(*row) for row in enumerate(texts)
    ]
    assert [kept for _, kept in collect_tuples(result_df, "doc_id", "kept")[-4:]] == [
        False,
        True,
        False,
        True,
    ]
    assert collect_tuples(result_df, "doc_id", "clean_text") == list(enumerate(texts))


def test_frequent_lines_are_removed_per_host(spark, either_plan):
    banners = [
        f"{'SUBSCRIBE' if n % 2 else 'Subscribe,'}  now for {n} euros!"
        for n in range(7)
    ]
    rows = [
        (n, f"{banner}\n{generate_text(n, 30)}\n\nend{'x' * n}", "en", None)
        for n, banner in enumerate(banners)
    ]
    rows += [
        (10, f"{banners[0]}\n{generate_text(10, 30)}", "en", "elsewhere"),
        (11, f"{banners[0]}\n{generate_text(11, 17)}", "en", None),
        (None, f"{generate_text(12, 30)}\n{banners[0]}", None, None),
    ]
    results = {
        row["doc_id"]: row
        for row in collect_records(
            apply_quality_rules(make_df(spark, SCHEMAS["documents"], rows))
        )
    }
    assert (results[1]["clean_text"], results[1]["n_removed_words"]) == (
        f"{generate_text(1, 30)}\n\nendx",
        5,
    )
    assert (results[10]["n_removed_lines"], results[None]["clean_text"]) == (
        0,
        generate_text(12, 30),
    )
    assert [doc_id for doc_id, row in results.items() if not row["kept"]] == [11]
    assert not results[11]["base_failed"]


def test_line_frequency_must_exceed_both_thresholds_ignoring_duplicate_documents(spark):
    shared_line_texts = [
        f"{line}\n{generate_text((line, n), 25)}"
        for line, n_docs in (("rare", 3), ("common", 4))
        for n in range(n_docs)
    ]
    docs_df = documents(
        spark,
        [
            *shared_line_texts,
            *[generate_text("copied", 40)] * 50,
            generate_text(1, 25),
            generate_text(2, 25),
        ],
    )
    for limits in (
        LineFrequencyLimits(documents=3, share=0.01),
        LineFrequencyLimits(documents=1, share=0.3),
    ):
        results = collect_tuples(
            apply_quality_rules(docs_df, limits=limits),
            "doc_id",
            "n_removed_lines",
            "kept",
        )
        assert [
            doc_id for doc_id, n_removed_lines, _ in results if n_removed_lines
        ] == [3, 4, 5, 6]
        assert all(kept for *_, kept in results)


@pytest.mark.parametrize("broadcast_keys", [tables.MAX_BROADCAST_KEYS, 0])
def test_removes_low_frequency_boilerplate_but_keeps_near_duplicates_on_large_host(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_keys)
    notice = "All rights reserved"
    story = "\n".join(generate_text(("story", part), 20) for part in range(3))
    bodies = [
        *(generate_text(n, 30) for n in range(6)),
        *(f"{story}\n{generate_text(('note', n), 4)}" for n in range(7)),
    ]
    other_texts = [
        f"{generate_text(('five', n), 30)}\njust five have this" for n in range(5)
    ]
    other_texts += [generate_text(("other", n), 25) for n in range(1_500)]
    texts = [f"{body}\n{notice}" for body in (generate_text("thin", 18), *bodies)]
    results = collect_tuples(
        apply_quality_rules(documents(spark, [*texts, *other_texts])),
        "doc_id",
        "clean_text",
        "kept",
    )
    assert results == [
        (n, text, n > 0)
        for n, text in enumerate([generate_text("thin", 18), *bodies, *other_texts])
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
