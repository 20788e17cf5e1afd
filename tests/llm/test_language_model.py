import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from churnmill.llm.language_model import score_documents, train_language_model
from churnmill.llm.log_bilinear import END_SYMBOL, LogBilinear, ModelSettings
from churnmill.llm.queries import language_model_scores
from churnmill.llm.tables import SCHEMAS, read_table
from tests.helpers import (
    make_df,
    collect_single_record,
    collect_records,
    collect_tuples,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    shortlist=20, classes=8, far_symbols=6, dimensions=6, batch_size=128
)


def reference_tokenize(text):
    return [*split_words(text, lower=True), None]


def assert_baseline(scored_rows, texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in scored_rows:
        tokens = reference_tokenize(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row["score"] < 0


def test_baseline_matches_reference_and_model_outperforms_it_on_held_out_texts(
    spark, extract
):
    texts = dict(
        collect_tuples(read_table(spark, extract, "documents"), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    scored_rows = collect_records(language_model_scores(spark, extract))
    assert (
        len(scored_rows) == len(texts)
        and {row["doc_id"] for row in scored_rows if row["held_out"]} == held_out_ids
    )
    assert_baseline(
        scored_rows,
        texts,
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
    )
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row in scored_rows if row["held_out"]]
        )
        > 0.9
    )


def test_rare_tokens_in_edge_case_rows_are_resolved_by_join(spark, either_plan):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 50) for seed in range(40)),
    ]
    texts = {
        None: "</s> never seen",
        100: generate_text("new", 80),
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    docs_df = with_clashing_columns(
        make_df(spark, SCHEMAS["documents"], [*texts.items()] * 2),
        "score",
        "tail",
        "token",
    )
    model = train_language_model(
        documents(spark, training_texts).repartition(3),
        SMALL_MODEL_SETTINGS,
        head_tokens=30,
    )
    scored_rows = collect_records(score_documents(docs_df, model))
    assert len(scored_rows) == 2 * len(texts)
    assert_baseline(scored_rows, texts, training_texts)

    symbols = np.arange(len(model.masses))
    for context in (0, 9, model.network.n_contexts - 1):
        log_scores = model.network.log_scores(np.full(len(symbols), context), symbols)
        assert np.exp(
            log_scores - model.log_normalisers[context]
        ).sum() == pytest.approx(1, abs=1e-5)
    assert model.masses.sum() == model.n_tokens + 0.5 * (
        model.n_distinct + SMALL_MODEL_SETTINGS.classes
    )


def test_model_learns_word_order_from_two_token_context(spark):
    model = train_language_model(
        documents(spark, ["a x b", "c x d"] * 20_000).coalesce(2), SMALL_MODEL_SETTINGS
    )
    scored_df = score_documents(documents(spark, ["a x b", "a x d", "b x a"]), model)
    seen_prob, mismatched_prob, reversed_prob = (
        10**score for _, score in collect_tuples(scored_df, "doc_id", "score")
    )
    assert 0.4 < seen_prob < 0.6 and reversed_prob < mismatched_prob < 0.05


def test_training_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [generate_text(seed, 50) for seed in range(60)])
    sharded_settings = replace(SMALL_MODEL_SETTINGS, shard_tokens=400)
    coalesced_model, repartitioned_model = (
        train_language_model(df, sharded_settings)
        for df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert coalesced_model.network.parameters == pytest.approx(
        repartitioned_model.network.parameters, abs=1e-6
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    row = collect_single_record(score_documents(documents(spark, ["two words"]), model))
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and row["score"] < 0
    assert score_documents(documents(spark, []), model).count() == 0


def test_contexts_do_not_cross_document_boundaries():
    network = LogBilinear.untrained(np.full(10, 0.1), SMALL_MODEL_SETTINGS)
    second_doc_contexts = network.contexts(
        np.array([3, 4, END_SYMBOL, 5, 2, END_SYMBOL])
    )[3:]
    assert (
        second_doc_contexts.tolist()
        == network.contexts(np.array([5, 2, END_SYMBOL])).tolist()
    )


def test_noise_contrastive_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    unigram = np.full(10, 0.1)
    network = LogBilinear.untrained(unigram, SMALL_MODEL_SETTINGS)
    contexts = rng.integers(network.n_contexts, size=30)
    symbols = rng.integers(10, size=30)
    noise = rng.integers(10, size=SMALL_MODEL_SETTINGS.noise_samples)

    def compute_objective(parameters):
        def compute_logits(context_ids, symbol_ids):
            scores = LogBilinear(parameters, unigram, SMALL_MODEL_SETTINGS).log_scores(
                context_ids, symbol_ids
            )
            return scores.astype(float) - np.log(len(noise) * unigram[symbol_ids])

        noise_logits = compute_logits(
            np.repeat(contexts, len(noise)), np.tile(noise, len(contexts))
        )
        return (
            -np.logaddexp(0, -compute_logits(contexts, symbols)).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    step = rng.normal(0, 1e-2, network.parameters.shape)
    finite_difference = (
        compute_objective(network.parameters + step)
        - compute_objective(network.parameters - step)
    ) / 2
    assert (
        network.gradient(contexts[None], symbols[None], noise[None]) * step
    ).sum() == pytest.approx(finite_difference, rel=0.01)
