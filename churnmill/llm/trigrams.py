"""Boolean trigram queries and an inverted index for prefiltering regular expression searches."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from operator import and_, or_
from re import _parser as syntax
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
)

# Subpatterns with more literal variants than this are not expanded into trigrams.
MAX_LITERAL_VARIANTS = 16
# Syntax that Java interprets differently from the Python parser used here: nested and intersected character
# classes, vertical whitespace, octal escapes, and the comments and Unicode case flags.
JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-zA-Z]*[xuU]")
# Characters by descending frequency in English. Unlisted characters rank as rarer. The order only affects performance.
CHARS_BY_FREQUENCY = " etaoinsrhldcumfp\n.,gwybvkxjqz"


@dataclass(frozen=True)
class Query:
    """An AND ("all") or OR ("any") of terms, each a lowercase trigram or a nested query."""

    needs: Literal["all", "any"]
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ({term} if isinstance(term, str) else term.trigrams())
        }

    def thinned(self) -> "Query":
        """Relax the query to reduce indexing cost: each AND keeps only the trigrams containing its rarest character."""
        rarest = _rarest_char(
            "".join(term for term in self.terms if isinstance(term, str))
        )
        retained_terms = (
            term
            for term in self.terms
            if self.needs == "any" or isinstance(term, Query) or rarest in term
        )
        return Query(
            self.needs,
            tuple(
                term if isinstance(term, str) else term.thinned()
                for term in retained_terms
            ),
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether a text's trigram array satisfies the query."""
        predicates = (
            array_contains(trigrams, t) if isinstance(t, str) else t.holds_for(trigrams)
            for t in self.terms
        )
        return reduce(and_ if self.needs == "all" else or_, predicates)


def build_trigram_query(pattern: str) -> Query | None:
    """Build a case-insensitive query that every match of `pattern` satisfies, or None if no trigram is required."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def build_index(
    documents: DataFrame, key: Column, trigrams: Iterable[str]
) -> DataFrame:
    """Index the given lowercase ASCII trigrams, with a (`trigram`, `key`) posting per row whose `text` contains one.

    Each text is scanned once. The regex anchors on the rarest character of each trigram and, on a match, captures
    the ASCII window covering all trigrams around that character. An index of all trigrams would be larger than the
    texts themselves.
    """
    targets = sorted(trigrams)
    ascii_char = r"\p{ASCII}"
    anchor = f"[{re.escape(''.join(sorted(set(map(_rarest_char, targets)))))}]"
    in_trigram = f"(?<=(?={_build_trie_pattern(targets)}){ascii_char}{{1,3}})"
    window = f"(?<=(?=({ascii_char}{{3,5}}))(?:{ascii_char}{{3}}|(?<!{ascii_char}){ascii_char}{{1,2}}))"
    windows = array_distinct(
        regexp_extract_all("text", lit(f"(?i){anchor}{in_trigram}{window}"), 1)
    )
    candidates = transform(
        windows,
        lambda match: array(*(substring(lower(match), i, 3) for i in (1, 2, 3))),
    )
    matched_trigrams = array_intersect(flatten(candidates), lit(targets))
    return documents.select(key.alias("key"), "text").select(
        explode(matched_trigrams).alias("trigram"), "key"
    )


def _rarest_char(text: str) -> str:
    return min(
        text,
        key=lambda character: (CHARS_BY_FREQUENCY[::-1].find(character), character),
        default="",
    )


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a regex alternation with common prefixes factored out. `words` must be sorted and of equal length."""
    if not words[0]:
        return ""
    groups = groupby(words, lambda word: word[0])
    return f"(?:{'|'.join(re.escape(head) + _build_trie_pattern([word[1:] for word in group]) for head, group in groups)})"


def _build_sequence_query(nodes: Sequence[tuple]) -> Query | None:
    """Build an AND query by merging adjacent nodes with few variants into runs and requiring one variant per run."""
    terms, run_variants = [], {""}
    for opcode, operand in nodes:
        variants = _expand_variants(opcode, operand)
        if extended_variants := _concat_variants([run_variants, variants]):
            run_variants = extended_variants
            continue
        terms.append(_build_variants_query(run_variants))
        run_variants = variants or {""}
        if variants is None:
            terms.append(_build_subpattern_query(opcode, operand))
    return _combine_queries("all", [*terms, _build_variants_query(run_variants)])


def _build_subpattern_query(opcode: int, operand: tuple) -> Query | None:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _combine_queries(
            "any", [_build_sequence_query(branch) for branch in operand[1]]
        )
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and operand[0] > 0
    ):
        return _build_sequence_query(operand[2])
    return None


def _expand_variants(opcode: int, operand: tuple | int) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or None if they are too many, unknown or non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 0x80 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and operand[1] < 0x80:
        return _union_variants(
            [{chr(code).lower()} for code in range(operand[0], operand[1] + 1)]
        )
    if opcode is syntax.IN:
        return _union_variants([_expand_variants(*member) for member in operand])
    if opcode is syntax.SUBPATTERN:
        return _concat_variants([_expand_variants(*node) for node in operand[-1]])
    if opcode is syntax.BRANCH:
        return _union_variants(
            [
                _concat_variants([_expand_variants(*node) for node in branch])
                for branch in operand[1]
            ]
        )
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and operand[1] <= MAX_LITERAL_VARIANTS
    ):
        variants = _concat_variants([_expand_variants(*node) for node in operand[2]])
        return _union_variants(
            [
                _concat_variants([variants] * count)
                for count in range(operand[0], operand[1] + 1)
            ]
        )
    return None


def _union_variants(alternatives: Sequence[set[str] | None]) -> set[str] | None:
    variants = None if None in alternatives else set().union(*alternatives)
    return variants if variants and len(variants) <= MAX_LITERAL_VARIANTS else None


def _concat_variants(parts: Sequence[set[str] | None]) -> set[str] | None:
    variants = {""}
    for part in parts:
        if part is None or len(variants) * len(part) > MAX_LITERAL_VARIANTS:
            return None
        variants = {left + right for left, right in product(variants, part)}
    return variants


def _build_variants_query(variants: set[str]) -> Query | None:
    subqueries = [
        _combine_queries("all", [text[i : i + 3] for i in range(len(text) - 2)])
        for text in sorted(variants)
    ]
    return _combine_queries("any", subqueries)


def _combine_queries(
    operator: Literal["all", "any"], terms: Sequence[Query | str | None]
) -> Query | None:
    """Deduplicate and combine terms into one query. None represents a term that matches every text."""
    if operator == "any" and None in terms:
        return None
    unique_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    if len(unique_terms) == 1 and isinstance(unique_terms[0], Query):
        return unique_terms[0]
    return Query(operator, unique_terms) if unique_terms else None
