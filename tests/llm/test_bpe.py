import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnmill.llm import bpe, pretokenizer
from churnmill.llm.merges import MergeTable
from churnmill.llm.queries import token_round_trip
from churnmill.llm.tables import read_table
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "́",
    "я",
]


def tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTE_LEVEL])
def both(request):
    return bpe.Codec(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(tokens, skip_special_tokens=False) for tokens in expected
    ]


def test_plain_letters_and_punctuation_match_reference_encoding(both):
    codec, reference = both
    rng = random.Random(0)
    letters = pretokenizer.PLAIN_LETTERS
    suffixes = ["", *pretokenizer.PLAIN_PUNCTUATION, "..", "\n", ".\n"]
    texts = [
        f"{c} a{c}Z\n\n{c}{rng.choice(letters)}  {c}{rng.choice(suffixes)}"
        for c in letters
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_matches_alphabetic_added_token_inside_word(tmp_path):
    reference = Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    text = "unMASKed MASK, Mask"
    reference.add_special_tokens(["MASK"])
    reference.save(str(tmp_path / "masked.json"))
    encoded = bpe.Codec(str(tmp_path / "masked.json")).encode(pa.array([text]))
    assert encoded.to_pylist() == [reference.encode(text, add_special_tokens=False).ids]


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoding_matches_merging_by_rank(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 14:
        vocab = range(2 + len(merges))
        merges.setdefault(
            tuple(rng.choices(vocab, [1 / (1 + token) for token in vocab], k=2)),
            len(vocab),
        )

    def merge_by_rank(word):
        tokens = list(word)
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            merged_id, i = min(candidates)
            tokens[i : i + 2] = [merged_id]
        return tokens

    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()], 16)
    for ordered_words in (words, sorted(words)):
        assert table.encode(pa.array(ordered_words)).to_pylist() == [
            merge_by_rank(word) for word in ordered_words
        ]


def test_shared_prefix_is_encoded_once(monkeypatch):
    table, calls = MergeTable([(0, 1, 3)], 4), []
    original_last_token = table._last_token
    monkeypatch.setattr(
        table,
        "_last_token",
        lambda *args: calls.append(args) or original_last_token(*args),
    )
    words = pa.array([[0, 1] * 10 + [last_token] for last_token in range(3)])
    assert table.encode(words).to_pylist() == [
        [3] * 10 + [last_token] for last_token in range(3)
    ]
    assert len(calls) == 20 + 3


def test_corpus_digests_match_reference_tokenizer(spark, extract):
    reference = Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, extract, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_tuples(token_round_trip(spark, extract)) == expected


def test_byte_level_tokenizer_round_trips_edge_case_texts(spark):
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "ids", "decoded"
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, tokenizer_path(BYTE_LEVEL)), tokenizer_path(BYTE_LEVEL)
    )
    assert collect_tuples(decoded_df, "doc_id", "decoded") == [
        (i, text or "") for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    assert bpe.round_trip(documents(spark, [])).count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        spark, "n int, ids array<bigint>", [(0, None), (1, [None, -1, 10**12, 0, 1])]
    )
    assert collect_tuples(bpe.decode(ids_df), "n", "decoded") == [(0, ""), (1, '! "')]


@pytest.mark.parametrize("window_bytes", [1, 40, 1_000])
def test_encoding_is_independent_of_window_and_branch_sizes(
    both, monkeypatch, window_bytes
):
    codec, reference = both
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window_bytes)
    monkeypatch.setattr(bpe, "WORDS_PER_BRANCH", 2)
    monkeypatch.setattr(pretokenizer, "CHUNKS_AT_ONCE", 3)
    batches = [
        ["a lower bound", ""],
        [""],
        ["a lowest bound<|endoftext|>"],
        ["low", "bounds"],
    ]
    encoded = codec.encode_batches(
        pa.record_batch({"text": texts}) for texts in batches
    )
    expected = [
        [reference.encode(text, add_special_tokens=False).ids for text in texts]
        for texts in batches
    ]
    assert [ids.to_pylist() for ids in encoded] == expected


def test_rejects_tokenizer_that_splits_letter_runs(tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_ENDS)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
        "Regex": r"\p{L}{1,20}|\S"
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="runs of letters"):
        bpe.Codec(str(tmp_path / "other.json"))


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="adds a space"):
        bpe.Codec(str(tmp_path / "other.json"))
