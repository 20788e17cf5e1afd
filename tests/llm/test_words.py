import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from churnmill.llm import words as W
from churnmill.llm.batches import slice_batches, with_computed_columns
from churnmill.llm.bloom import build_filter, may_contain
from churnmill.llm.expressions import BLOCK_SIZE, running_totals
from churnmill.llm.tables import store, working_tables
from churnmill.sources.files import list_subfolders
from churnmill.sources.scratch import shared_folder
from tests.helpers import make_df, get_physical_plan, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, split_words


@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \n\t", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=2,
    )
)
@settings(database=None, deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = W.split_words(pa.array(texts, pa.string())[1:], W.LOWERCASE_TABLE)
    expected = [split_words(text, lower=True) for text in texts[1:]]
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, actual.hashes.tolist())))
        == len(set(all_words))
        == len(set(actual.hashes.tolist()))
    )


def test_slice_batches_yields_each_row_once_without_splitting_text():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 100, "", "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], size=10)
    ]
    assert slices == [["a" * 6, None, "b" * 6], ["c" * 100], ["", "d"]]


def test_invalid_utf8_bytes_are_replaced():
    # The second value is deliberately invalid UTF-8.
    texts = pa.array([None, b"caf\xe9 Noir", b""], pa.binary()).view(pa.string())
    (batch_slice,) = slice_batches([pa.record_batch({"text": texts})])
    assert batch_slice["text"].to_pylist() == [None, "caf\ufffd Noir", ""]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    docs_df = documents(spark, ["a b", None, "c"])
    counts_df = with_computed_columns(
        docs_df,
        ["text"],
        lambda batch: {"N_CHARS": W.split_normalised_words(batch["text"]).counts},
        "N_CHARS int",
    )
    filtered_df = counts_df.filter("n_chars > 1")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_tuples(filtered_df) == [(0, "a b", "en", "site", 2)]


def test_running_totals_carry_across_blocks(spark):
    arrays = [
        list(range(size))
        for size in (0, 1, BLOCK_SIZE - 1, BLOCK_SIZE, BLOCK_SIZE + 1, 3 * BLOCK_SIZE)
    ]
    df = make_df(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    assert collect_tuples(df.select(running_totals(col("numbers")))) == [
        (np.cumsum(a).tolist(),) for a in arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = build_filter(hashes_df.filter("id < 10000"), "hash").value
    matches = may_contain(
        bloom_filter, hashes_df.toArrow().sort_by("id")["hash"].to_numpy()
    )
    assert matches[:10_000].all() and matches[10_000:].sum() < 5


def test_stored_file_count_depends_on_data_size_not_partition_count(spark):
    small_df, large_df = (
        store(spark.range(n_rows, numPartitions=20).selectExpr("xxhash64(id) AS id"))
        for n_rows in (100, 600_000)
    )
    assert (len(small_df.inputFiles()), small_df.count()) == (1, 100)
    assert len(large_df.inputFiles()) == min(2, spark.sparkContext.defaultParallelism)


def test_working_tables_are_removed_on_context_exit(spark):
    folders_before = list_subfolders(spark, shared_folder(spark))
    with working_tables(spark) as materialise:
        assert materialise(spark.range(3)).count() == 3
    assert set(list_subfolders(spark, shared_folder(spark))) <= set(folders_before)
