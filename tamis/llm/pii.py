"""PII detection with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
From the votes over the whole corpus, expectation-maximisation estimates each labeler's reliability
and each span's probability. A logistic span classifier is trained on those soft labels and makes
the final prediction (Ratner et al., 2016). Valid matches of the four base patterns are always
reported, regardless of the classifier.

Texts are never shuffled; each document's spans stay in an array column on its row.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tamis.llm.expressions import split_around_spans, let, prefix_scan
from tamis.llm.pii_labelers import (
    BASE_ENTITY_TYPES,
    EXTENDED_ENTITY_TYPES,
    ENTITY_TYPES,
    LABELERS,
)
from tamis.llm.weak_supervision import fit_classifier, fit_label_model
from tamis.workspace import as_table, repartition_small_input

# `_FENCE` delimits matches. Any occurrence in the input text is first replaced with `_STAND_IN`.
_FENCE, _STAND_IN = "\x01", "\x02"
_CONTEXT_CHARACTERS = 40
_FEATURE_PATTERNS = {"has_digit": "[0-9]", "has_space": " ", "is_long": ".{20}"}


class SpanClassifier(NamedTuple):
    """Labeler reliabilities and the classifier weight of each vote and pattern feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def find_personal_data(documents: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, using a classifier trained on these documents.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and `is_base`. Spans are
    sorted by start, then kind. Base spans of different kinds may overlap. Extended spans are
    included if their probability is at least `threshold` and they overlap no other span.

    Null text is treated as empty and has no spans, and long texts are not truncated. Duplicate rows
    and null ids get no special handling. Other columns are ignored. Empty input gives empty output.
    """
    texts_df = repartition_small_input(documents.select("doc_id", "text"))
    candidates_df = as_table(
        texts_df.select("doc_id", candidates(col("text")).alias("candidates"))
    )
    classifier = train_span_classifier(candidates_df)
    return candidates_df.select(
        "doc_id", select_spans(col("candidates"), classifier, threshold).alias("spans")
    )


def redact_personal_data(documents: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved, and the spans match those of `find_personal_data`. To avoid
    shuffling the texts, they are scanned twice: once for training and once for redaction. Null text
    stays null. Empty input gives empty output.
    """
    text = col("text")
    input_df = repartition_small_input(documents)
    classifier = train_span_classifier(
        as_table(input_df.select(candidates(text).alias("candidates")))
    )
    spans = select_spans(candidates(text), classifier, threshold)
    return input_df.withColumn(
        "text", let(spans, lambda bound_spans: redact_spans(text, bound_spans))
    )


def candidates(text: Column) -> Column:
    """Return a text's candidate spans, each with `features`: labeler votes, then pattern flags."""

    def extract_candidates(sanitized_text: Column, has_digit: Column) -> Column:
        prefilters = {
            "email": sanitized_text.contains("@"),
            "phone": has_digit & sanitized_text.contains("+"),
        }
        base_matches = [
            _extract_matches(
                when(prefilters.get(name, has_digit), sanitized_text),
                entity_type.pattern,
                name,
            )
            for name, entity_type in BASE_ENTITY_TYPES.items()
        ]
        alternation = "|".join(
            entity_type.pattern for entity_type in EXTENDED_ENTITY_TYPES.values()
        )
        extended_pattern = rf"(?<![\wÀ-ɏ-])(?:{alternation})(?![\wÀ-ɏ])"
        return concat(
            *base_matches, _extract_matches(sanitized_text, extended_pattern, None)
        )

    def add_features(span: Column) -> Column:
        votes = [
            coalesce(2 * labeler(span).cast("int") - 1, lit(0))
            for labeler in LABELERS.values()
        ]
        pattern_flags = [
            span["value"].rlike(pattern).cast("int")
            for pattern in _FEATURE_PATTERNS.values()
        ]
        span_fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        ]
        return struct(*span_fields, array(*votes, *pattern_flags).alias("features"))

    sanitized_text = replace(text, lit(_FENCE), lit(_STAND_IN))
    candidate_spans = let(
        sanitized_text,
        lambda t: let(t.rlike("[0-9]"), lambda d: extract_candidates(t, d)),
    )
    return transform(candidate_spans, add_features)


def train_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Train on the `candidates` column, collecting only distinct feature vectors and counts."""
    feature_counts_df = (
        candidates_df.select(explode("candidates.features")).groupBy("col").count()
    )
    feature_names = [*LABELERS, *_FEATURE_PATTERNS]
    matrix = np.array(
        sorted([*vector, n] for vector, n in feature_counts_df.collect()), float
    )
    matrix = matrix.reshape(-1, len(feature_names) + 1)
    features, counts = matrix[:, :-1], matrix[:, -1]
    reliabilities, soft_labels = fit_label_model(features[:, : len(LABELERS)], counts)
    weights = fit_classifier(features, soft_labels, counts)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def select_spans(
    candidate_spans: Column, classifier: SpanClassifier, threshold: float = 0.6
) -> Column:
    """Filter a text's candidates to valid base spans and non-overlapping accepted extended spans."""

    def is_accepted(span: Column) -> Column:
        features = span["features"]
        score = sum(
            features[i] * weight for i, weight in enumerate(classifier.weights.values())
        )
        is_valid = features[list(LABELERS).index("regex_check")] == 1
        return when(span["is_base"], is_valid).otherwise(
            1 / (1 + exp(-score)) >= threshold
        )

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit(list(ENTITY_TYPES)), span["kind"]).alias("rank")
        return struct(
            *_select_fields(span, ["start"]),
            rank,
            *_select_fields(span, ["end", "kind", "is_base"]),
        )

    def drop_overlaps(spans: Column, running_max_ends: Column) -> Column:
        def has_no_overlap(span: Column, i: Column) -> Column:
            overlaps_previous = get(running_max_ends, i - 1) > span["start"]
            overlaps_next = get(spans, i + 1)["start"] < span["end"]
            return ~coalesce(overlaps_previous | overlaps_next, lit(False))

        return F.filter(
            spans, lambda span, i: span["is_base"] | has_no_overlap(span, i)
        )

    sorted_spans = sort_array(
        transform(F.filter(candidate_spans, is_accepted), to_sortable_struct)
    )
    selected_spans = let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest), lambda ends: drop_overlaps(spans, ends)
        ),
    )
    return transform(
        selected_spans,
        lambda s: struct(*_select_fields(s, ["kind", "start", "end", "is_base"])),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`."""
    placeholders = transform(
        spans, lambda span: format_string("[%s]", upper(span["kind"]))
    )
    parts = zip_with(
        split_around_spans(text, spans), placeholders, lambda a, b: concat_ws("", a, b)
    )
    return when(text.isNotNull(), array_join(parts, ""))


def _select_fields(span: Column, names: Sequence[str]) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _extract_matches(text: Column, pattern: str, base_kind: str | None) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and surrounding context."""

    def infer_extended_kind(value: Column) -> Column:
        anchored_patterns = {
            name: f"^(?:{entity_type.pattern})$"
            for name, entity_type in EXTENDED_ENTITY_TYPES.items()
        }
        return coalesce(
            *(
                when(value.rlike(regex), name)
                for name, regex in anchored_patterns.items()
            )
        )

    def build_spans(parts: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            span = struct(
                (lit(base_kind) if base_kind else infer_extended_kind(value)).alias(
                    "kind"
                ),
                get(ends, i - 1).alias("start"),
                get(ends, i).alias("end"),
                lit(base_kind is not None).alias("is_base"),
                value.alias("value"),
                right(get(parts, i - 1), lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(get(parts, i + 1), lit(_CONTEXT_CHARACTERS)).alias("after"),
            )
            return when(i % 2 == 1, span)

        return array_compact(transform(parts, build_span))

    def convert_parts_to_spans(parts: Column) -> Column:
        ends = prefix_scan(transform(parts, lambda part: length(part)), operator.add)
        return when(
            size(parts) > 1,
            let(ends, lambda bound_ends: build_spans(parts, bound_ends)),
        )

    # The parts alternate between unmatched text (even indices) and matches (odd indices).
    parts = split(regexp_replace(text, pattern, f"{_FENCE}$0{_FENCE}"), _FENCE)
    return coalesce(let(parts, convert_parts_to_spans), array())
