import random

import numpy as np
import pyarrow as pa
import pytest

from churnmill.llm.convnet import ConvNet, NetworkSettings
from churnmill.llm.queries import toxicity_scores
from churnmill.llm.tables import SCHEMAS, read_table
from churnmill.llm.toxicity import SampleLimits, calibrate, rate_toxicity
from tests.helpers import make_df, collect_records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FAST_NETWORK_SETTINGS = NetworkSettings(steps=150)


def generate_comment(seed, *phrases):
    """Generate a synthetic comment with the given phrases (e.g. fake insults) separated by filler text."""
    return (
        " ".join(f"{generate_text((seed, phrase), 12)} {phrase}" for phrase in phrases)
        + " "
        + generate_text(seed, 12)
    )


def test_precision_and_recall_on_held_out_documents(spark, extract):
    scored_pdf = (
        toxicity_scores(spark, extract)
        .join(read_table(spark, extract, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(scored_pdf) == read_table(spark, extract, "documents").count()
        and scored_pdf["score"].between(0, 1).all()
    )
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].dropna()
    true_positives = (held_out_pdf["predicted"] * held_out_pdf["toxic"]).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf["predicted"].sum()
        and true_positives >= 0.7 * held_out_pdf["toxic"].sum()
    )


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    def make_examples(seeds):
        texts = [
            (
                generate_comment(seed, "soggy biscuit")
                if seed % 2
                else generate_comment(seed, "soggy", "biscuit")
            )
            for seed in seeds
        ]
        texts += [generate_text(("plain", seed), 30) for seed in seeds]
        return pa.array(texts), np.array(
            [seed % 2 for seed in seeds] + [0] * len(seeds), float
        )

    texts, labels = make_examples(range(400))
    network = ConvNet.fit(pa.chunked_array([texts]), labels, NetworkSettings())
    texts, labels = make_examples(range(400, 500))
    assert ((network.score(texts) >= 0.5) == labels).mean() > 0.95


def test_documents_are_scored_independently_without_truncation(spark, either_plan):
    texts = [
        generate_comment(doc_id, "grumpkin" if doc_id % 4 == 0 else "friend")
        for doc_id in range(200)
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels = make_df(
        spark,
        SCHEMAS["labels"],
        [*labels, *labels[:9], (None, 1, 1), (3, 1, None), (999, 1, 1)],
    )
    long_text = generate_text("long", 30_000)
    unlabelled_rows = [
        (500, long_text),
        (501, f"{long_text} Grumpkin!"),
        (None, "grumpkin"),
        *((502, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, texts).union(
        make_df(spark, SCHEMAS["documents"], unlabelled_rows)
    )

    scored_rows = collect_records(
        rate_toxicity(
            with_clashing_columns(docs_df, "score", "toxic"),
            labels,
            FAST_NETWORK_SETTINGS,
            SampleLimits(100),
        )
    )
    assert len(scored_rows) == len(texts) + len(unlabelled_rows)
    assert {row["doc_id"] for row in scored_rows if row["flagged"]} == {
        *range(0, 200, 4),
        501,
        None,
    }


def test_no_documents_are_flagged_without_labels(spark):
    empty_labels_df = make_df(spark, SCHEMAS["labels"], [])
    assert (
        len(
            set(
                collect_tuples(
                    rate_toxicity(
                        documents(spark, EDGE_CASE_TEXTS), empty_labels_df
                    ).where("NOT flagged"),
                    "score",
                )
            )
        )
        == 1
    )
    assert rate_toxicity(documents(spark, []), empty_labels_df).count() == 0


def test_calibrates_decision_threshold_per_language(spark):
    rng = random.Random(0)
    score_ranges = {
        "de": ((0.0, 0.199), (0.2, 1.0)),
        None: ((0.0, 0.799), (0.8, 1.0)),
        "en": ((0.0, 0.1), (0.9, 1.0)),
    }
    rows = [
        (language, score, bool(toxic))
        for language, class_ranges in score_ranges.items()
        for toxic, (low, high) in enumerate(class_ranges)
        for score in (low, high, *(rng.uniform(low, high) for _ in range(10)))
    ]
    scored_df = make_df(
        spark,
        "lang string, score double, toxic boolean",
        [*rows, ("fr", 0.1, True), ("fr", 0.0, False)],
    )
    assert dict(collect_tuples(calibrate(scored_df))) == pytest.approx(
        {"de": 0.2, "en": 0.5, None: 0.8}
    )
