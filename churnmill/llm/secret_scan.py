"""Credential detection and redaction with a trigram index, using only Spark expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat,
    decode,
    encode,
    flatten,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from churnmill.llm.expressions import let, running_totals
from churnmill.llm.tables import broadcast_if_small, document_key, store
from churnmill.llm.trigrams import Query, build_index, build_trigram_query
from churnmill.sources.scratch import unique_name

PLACEHOLDER = "[REDACTED]"
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. `pattern` is a Java regex that must not match the empty string.

    The secret is the capture group `group`, which must end where the match ends. A match whose secret has fewer than
    `min_length` characters is dropped, and the search resumes after it. The span covers the secret or, with
    `whole_match`, the entire match including any prefix such as a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", 1, 6),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add or replace the `spans` column: an array with the (`kind`, `start`, `end`) of each secret found.

    Spans are zero-based, end-exclusive code point offsets. Each rule's matches are leftmost and non-overlapping. Spans
    are sorted by start, then by rule order. A null or empty text has no spans. Ids may be null or duplicated.

    A rule's regex runs only on documents whose postings satisfy its trigram query, or on all documents if it has no
    required trigrams. The texts are shuffled only if the candidate table is too large to broadcast.
    """
    rule_queries = (build_trigram_query(rule.pattern) for rule in rules)
    queries = {
        rule_index: query.thinned()
        for rule_index, query in enumerate(rule_queries)
        if query
    }
    key_column = unique_name("key")
    rules_column = unique_name("rules")
    if queries:
        candidates = broadcast_if_small(
            store(find_candidates(documents, queries)).toDF(key_column, rules_column)
        )
        documents = documents.join(
            candidates, document_key() == col(key_column), "left"
        )

    rule_matches = []
    for rule_index, rule in enumerate(rules):
        is_candidate = (
            array_contains(rules_column, rule_index)
            if rule_index in queries
            else lit(True)
        )
        rule_matches.append(
            when(is_candidate, _find_rule_matches(col("text"), rule, rule_index))
        )
    sorted_matches = sort_array(flatten(array_compact(array(*rule_matches))))
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sorted_matches,
        lambda s: struct(
            kinds[s["rule"]].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )
    return documents.withColumn("spans", spans).drop(key_column, rules_column)


def find_candidates(documents: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return the `key` of each document that satisfies any query, with the indices of those queries as `rules`.

    Grouping the postings by document evaluates the posting-list intersections and unions of all queries in one shuffle.
    """
    trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = build_index(documents, document_key(), trigrams)
    document_trigrams = postings.groupBy("key").agg(
        collect_set("trigram").alias("trigrams")
    )
    matched_rules = [
        when(query.holds_for(col("trigrams")), rule_index)
        for rule_index, query in queries.items()
    ]
    return document_trigrams.select(
        "key", array_compact(array(*matched_rules)).alias("rules")
    ).filter(size("rules") > 0)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each span of the text with a placeholder, merging overlapping or adjacent spans."""

    def extract_gaps(utf32_text: Column) -> Column:
        # With starts and ends sorted independently, unredacted text lies exactly between the n-th end and the next start.
        gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
        gap_ends = array_append(
            sort_array(spans["start"]), F.length(text).cast("bigint")
        )
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(start.alias("at"), (end - start).alias("size")),
        )
        valid_gaps = F.filter(
            gaps,
            lambda gap, index: (gap["size"] > 0)
            | (index == 0)
            | (index == size(spans)),
        )
        return transform(
            valid_gaps,
            lambda gap: _slice_code_points(utf32_text, gap["at"], gap["size"]),
        )

    return when(
        size(spans) > 0,
        array_join(let(encode(text, "UTF-32"), extract_gaps), placeholder),
    ).otherwise(text)


def _slice_code_points(utf32_text: Column, start: Column, length: Column) -> Column:
    """Return a substring of UTF-32 encoded text. Slicing a string column would rescan it from the start every time."""
    return decode(
        concat(
            lit(UTF32_BYTE_ORDER_MARK), substring(utf32_text, 4 * start + 1, 4 * length)
        ),
        "UTF-32",
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's (`start`, `rule`, `end`) spans, or null. Offsets are cumulative sums of match and gap lengths."""
    pattern = lit(rule.pattern)

    def build_span(end: Column, match: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(rule_index).alias("rule"),
            end.alias("end"),
        )

    def build_valid_spans(ends: Column, matches: Column, secrets: Column) -> Column:
        spans = zip_with(ends, matches if rule.whole_match else secrets, build_span)
        return F.filter(
            spans, lambda _, index: F.length(secrets[index]) >= rule.min_length
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return when(
            size(matches) > 0,
            let(secrets, lambda values: build_valid_spans(ends, matches, values)),
        )

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
