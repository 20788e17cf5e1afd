"""Pre-tokenization: splitting texts into the words that a byte-level tokenizer encodes independently.

Texts are first split at whitespace into chunks, which repeat far more often than texts do. Most chunks are *plain*: a
run of letters with an optional punctuation mark. These take a vectorised Arrow path. The ``tokenizers`` library
normalises and splits the rest, so that both steps follow the Unicode tables the vocabulary was built with.
"""

import json
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from churnmill.llm.batches import binary_array, list_array, lengths_to_offsets

# Byte-level vocabularies map a printable Latin-1 byte to itself, and the other bytes to U+0100, U+0101, ...
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_FALLBACK_CODE_POINTS = count(0x100)
BYTE_TO_CHAR = [
    chr(byte if byte in PRINTABLE_BYTES else next(_FALLBACK_CODE_POINTS))
    for byte in range(256)
]
CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}
# This byte never occurs in UTF-8, so it distinguishes an added token from a word that normalises to the same text.
ADDED_TOKEN_PREFIX = b"\xff"

# Latin, Greek and Cyrillic letters, which never combine with each other, and punctuation that commonly follows a word.
PLAIN_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x250), *range(0x386, 0x3CF), *range(0x400, 0x482)]),
    )
)
PLAIN_PUNCTUATION = ".,;:!?"
# Limit the batch size because the library processes chunks one at a time as Python objects.
CHUNKS_AT_ONCE = 1 << 15
# Synthetic text covering the edge cases on which tokenizers differ.
PROBE_TEXT = (
    "Camel camelCase,  naïve\nÉTUDE: вода οδός! It's 12.5 e.g. x;y \n z? "
    + "long" * 64
    + "."
)


class Pretokenizer:
    """Normalises and splits text into UTF-8 words per a tokenizer file. Added tokens start with `ADDED_TOKEN_PREFIX`."""

    def __init__(self, description: dict) -> None:
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(description | overrides))
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"] for token in description["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._lowers = self._normalize("A") == "a"
        letters = self._unaffected(PLAIN_LETTERS)
        punctuation = self._unaffected(PLAIN_PUNCTUATION)
        skipped_prefix, word_prefix = (
            ("", " ?") if self._words_of(" a") == [b" a"] else (r"[ \n]*", "")
        )
        self._plain_chunk = f"^{skipped_prefix}(?P<word>{word_prefix}[{letters}]+)(?P<mark>[{punctuation}]?)$"

    def check(self) -> None:
        """Raise `ValueError` if splitting `PROBE_TEXT` chunk by chunk differs from splitting it as a whole."""
        chunked_words = self.split(
            split_at_whitespace(pa.array([PROBE_TEXT])).values.dictionary_decode()
        ).values.to_pylist()
        if list(filter(None, chunked_words)) != self._words_of(PROBE_TEXT):
            raise ValueError("The tokenizer does not split texts into runs of letters")

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. The result may contain empty words."""
        batch_starts = range(0, max(len(chunks), 1), CHUNKS_AT_ONCE)
        return pa.concat_arrays(
            [
                self._split_some(chunks.slice(start, CHUNKS_AT_ONCE).view(pa.string()))
                for start in batch_starts
            ]
        )

    def _split_some(self, chunks: pa.Array) -> pa.ListArray:
        matches = pc.extract_regex(chunks, self._plain_chunk)
        words, punctuation = matches.drop_null().flatten()
        combined = pa.concat_arrays(
            [pc.ascii_lower(words) if self._lowers else words, punctuation]
        ).view(pa.binary())
        plain_words = list_array(
            combined.take(np.arange(len(combined)).reshape(2, -1).T.ravel()),
            np.full(len(words), 2),
        )
        fallback_words = pa.array(
            map(self._words_of, chunks.filter(matches.is_null()).to_pylist()),
            plain_words.type,
        )
        is_plain = matches.is_valid().to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_words, fallback_words]).take(indices)

    def _words_of(self, text: str) -> list[bytes]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(ADDED_TOKEN_PREFIX + part.encode())
            else:
                words += [
                    token_to_bytes(word)
                    for word, _ in self._split(self._normalize(part))
                ]
        return words

    def _unaffected(self, characters: str) -> str:
        """Return the characters that start no added token and that normalisation preserves, apart from lowercasing A-Z."""
        first_chars = {token[0] for token in self._added}
        expected_chars = (
            characters.encode().lower().decode() if self._lowers else characters
        )
        return "".join(
            c
            for c, expected in zip(characters, expected_chars)
            if c not in first_chars and self._normalize(c) == expected
        )


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(CODE_POINT_TO_BYTE).encode("latin-1")


def split_at_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text into dictionary-encoded chunks.

    A boundary falls before a space or line feed that follows a visible ASCII character or a two-byte letter. Neither
    words nor normalisation cross such a boundary.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    raw = b"".join(texts.to_pylist())
    data = np.frombuffer(b"  " + raw + b" ", np.uint8)
    two_back = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (two_back > 0xC2) & (two_back < 0xE0)
    )
    is_boundary = ((current == ord(" ")) | (current == ord("\n"))) & after_visible
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return list_array(
        binary_array(raw, chunk_offsets).dictionary_encode(),
        np.diff(np.searchsorted(chunk_offsets, text_offsets)),
    )
