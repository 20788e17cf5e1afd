import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnmill.llm.bpe import DEFAULT_TOKENIZER
from churnmill.llm.tables import SCHEMAS, store
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, tokenizer_dir):
    original = generate_text("original", 200)
    question = generate_text("question", 30)
    banner = "Accept all our cookies"
    texts = {
        **{doc_id: f"{generate_text(doc_id, 60)}\n{banner}" for doc_id in range(8)},
        10: original,
        11: original,
        12: replace_words(original, [50]),
        13: f"{generate_text(13, 60)} {question}",
        # Dummy password, not a real credential.
        14: f"{generate_text(14, 60)} password=made-up-password",
        None: generate_text("no id", 40),
        **dict(enumerate(EDGE_CASE_TEXTS, start=20)),
    }
    make_df(spark, SCHEMAS["benchmark"], [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_df(spark, SCHEMAS["documents"], [*texts.items(), (0, texts[0])])
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(
            stage(spark, with_clashing_columns(docs_df, "kept", "spans"), str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")])
    assert ids_by_stage == [
        [0, *range(8), 10, 11, 12, 13, 14, None],
        [*range(8), 10, 13, 14, None],
        *[[*range(8), 10, 14, None]] * 2,
    ]

    expected_texts = {
        n: texts[n]
        .removesuffix(f"\n{banner}")
        .replace("made-up-password", "[REDACTED]")
        for n in ids_by_stage[-1]
    }
    assert collect_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_tuples(encoded_df, "doc_id", "ids") == [
        (n, reference_tokenizer.encode(text).ids) for n, text in expected_texts.items()
    ]


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, SCHEMAS["benchmark"], [(1, generate_text(1, 20))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
