"""Secret detection and redaction using only built-in Spark functions.

Three regex rules detect secrets with known formats. Other keys are detected by their randomness:
one character-level Markov model is trained on random strings and another on ordinary identifiers.
A long token is flagged as a secret if it is far more likely under the first model.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    encode,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    initcap,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from countersign.llm.arrays import let, prefix_scan

RULE_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6

# Token characters, grouped by class. Markov state 0 represents the start of a token.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_NUM_STATES = len(_ALPHABET) + 1
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_MIN_SAMPLE_LENGTH = 12
# Character transitions that do not occur in words or word-based identifiers.
_NON_WORD_PATTERN = r"[0-9][A-Za-z]|[a-z][A-Z][^a-z]|[A-Za-z]\+"
# The weight of each sample in characters, and the fixed-point scale that keeps counts integral.
_SAMPLE_WEIGHT, _UNITS = 16, 1 << 16
# Separator lines and padding repeat one rare transition, which could exceed any ratio threshold.
_MIN_DISTINCT_CHARS = 6
# Interpolation weight of the class-level probabilities, which help a model generalise to
# character sequences missing from its training samples.
_CLASS_SMOOTHING_WEIGHT = 0.5


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex rules and a log-likelihood ratio per character transition.

    A token is classified as random if it reaches ``min_length`` and its ratio sum reaches ``min_ratio``.
    """

    step_ratios: Sequence[float]
    min_length: int = _MIN_SAMPLE_LENGTH
    min_ratio: float = 15.0

    @classmethod
    def fit(cls, samples: DataFrame) -> SecretScanner:
        """Fit on all ``sample`` strings and their ``is_random`` labels, skipping nulls.

        Samples are weighted equally regardless of length. Unless both labels are present, only the
        regex rules detect secrets.
        """
        weight = expr(
            f"{_SAMPLE_WEIGHT * _UNITS} DIV greatest(octet_length(sample), 1) AS units"
        )
        transitions_df = samples.select(
            "is_random",
            weight,
            explode(_encode_transitions(col("sample"))).alias("step"),
        )
        counts = {True: Counter(), False: Counter()}
        totals_df = transitions_df.dropna().groupBy("is_random", "step").sum("units")
        for is_random, transition, total in totals_df.collect():
            counts[is_random][divmod(transition, _NUM_STATES)] = total / _UNITS
        if not all(counts.values()):
            return cls([0.0] * _NUM_STATES**2)
        probs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            [
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in probs
            ]
        )

    def randomness(self, token: Column) -> Column:
        """Return the log-likelihood ratio ln(P(token | random) / P(token | ordinary))."""
        ratios = from_json(lit(json.dumps(self.step_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(token), lit(0.0), lambda acc, x: acc + ratios[x]
        )

    def spans(self, text: Column | str) -> Column:
        """Return detected secrets as ``kind``, ``start`` and exclusive ``end``, in code points.

        Spans are sorted by start, then by kind (rule order, then ``random``), and different kinds
        may overlap. Text of any length is scanned in full; null or empty text returns an empty
        array. No other column is read, so any table can be scanned.
        """
        text = coalesce(text, lit(""))
        token_pattern = f"{_TOKEN_CHARACTER}{{{self.min_length},}}"
        findings = concat(
            _find_match_spans(
                text,
                0,
                _ASSIGNMENT_PATTERN,
                lambda match: _is_secret(_extract_assigned_value(match)),
            ),
            _find_match_spans(text, 1, _ACCESS_KEY_PATTERN),
            _find_match_spans(text, 2, _HEX_PATTERN),
            _find_match_spans(text, 3, token_pattern, self._is_random),
        )
        kinds = lit([*RULE_KINDS, RANDOM_KIND])
        return transform(
            sort_array(findings),
            lambda span: struct(
                kinds[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    def redact(self, text: Column | str, mask: str = "[REDACTED]") -> Column:
        """Replace each group of overlapping secret spans with one ``mask``. Nulls are preserved."""
        text = col(text) if isinstance(text, str) else text
        return let(
            self.spans(text),
            lambda spans: when(size(spans) == 0, text).otherwise(
                _mask_spans(text, spans, mask)
            ),
        )

    def _is_random(self, token: Column) -> Column:
        has_enough_distinct = (
            size(array_distinct(split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        return has_enough_distinct & (self.randomness(token) >= self.min_ratio)


def build_training_samples(docs: DataFrame) -> DataFrame:
    """Build rule-labelled samples for ``SecretScanner.fit`` from each document's full ``text``.

    Distinct values matched by the rules are labelled random, as are text digests, which cover the
    encodings that no rule matches. Long word-like tokens are labelled ordinary, as are identifiers
    synthesised from phrases throughout each text. All other tokens are left out, since they may be
    the very secrets the models need to detect.
    """
    text = col("text")
    assigned = F.filter(
        regexp_extract_all(text, lit(_ASSIGNMENT_PATTERN), 2), _is_secret
    )
    keys = regexp_extract_all(text, lit(f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}"), 0)
    unmatched_text = regexp_replace(
        text, f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_ASSIGNMENT_PATTERN}", " "
    )
    tokens = regexp_extract_all(
        unmatched_text, lit(f"{_TOKEN_CHARACTER}{{{_MIN_SAMPLE_LENGTH},}}"), 0
    )
    samples_by_label = create_map(
        lit(True),
        concat(assigned, keys, _encoded_digests(text)),
        lit(False),
        concat(
            F.filter(tokens, lambda token: ~token.rlike(_NON_WORD_PATTERN)),
            _synthesize_identifiers(text),
        ),
    )
    labelled_df = (
        docs.select("text")
        .dropna()
        .select(explode(samples_by_label).alias("is_random", "samples"))
    )
    return labelled_df.select(
        explode("samples").alias("sample"), "is_random"
    ).distinct()


def _extract_assigned_value(match: Column) -> Column:
    return regexp_extract(match, _ASSIGNMENT_PATTERN, 2)


def _is_secret(assigned: Column) -> Column:
    return length(assigned) >= _MIN_ASSIGNED_LENGTH


def _encoded_digests(text: Column) -> Column:
    """Hash the text into pseudorandom Base64, URL-safe Base64 and single-case alphanumeric strings."""

    def build_variants(digest: Column) -> Column:
        alnum = translate(digest, "+/", "")
        return array(digest, translate(digest, "+/", "-_"), upper(alnum), lower(alnum))

    return let(substring(base64(unhex(sha2(text, 256))), 1, 32), build_variants)


def _synthesize_identifiers(text: Column) -> Column:
    """Sample a phrase every few thousand characters and format it in code, path and URL styles."""
    phrase_pattern = r"(?s)\b((?:[A-Za-z]{1,20} ){1,4}[A-Za-z]{1,20}).{0,4000}"

    def build_variants(phrase: Column) -> Column:
        delimited = [translate(lower(phrase), " ", separator) for separator in "_-/"]
        pascal_case = translate(initcap(phrase), " ", "")
        upper_case = upper(phrase)
        number = pmod(F.hash(phrase), lit(300)).cast("string")
        numbered = concat(substring_index(phrase, " ", -1), number, pascal_case)
        return array(*delimited, numbered, translate(upper_case, " ", "_"))

    return flatten(
        transform(regexp_extract_all(text, lit(phrase_pattern), 1), build_variants)
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as an integer. Out-of-alphabet characters reset the state."""
    states = transform(split(token, ""), lambda char: instr(lit(_ALPHABET), char))

    def encode_bigrams(sequence: Column) -> Column:
        return transform(
            sequence,
            lambda state, i: zeroifnull(get(sequence, i - 1)) * _NUM_STATES + state,
        )

    return when(token != "", let(states, encode_bigrams)).otherwise(array())


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(next | previous) per transition, interpolating character and class frequencies."""
    state_classes = ["^", *(members for members in _CHARACTER_CLASSES for _ in members)]
    class_counts, outgoing = Counter(), Counter()
    for (src, dst), count in counts.items():
        class_counts[state_classes[src], state_classes[dst]] += count
        outgoing.update({src: count, state_classes[src]: count})

    def estimate_prob(src: int, dst: int) -> float:
        if dst == 0:
            return 1.0
        src_class = state_classes[src]
        dst_class = state_classes[dst]
        p_class = (
            (class_counts[src_class, dst_class] + 1)
            / (outgoing[src_class] + len(_CHARACTER_CLASSES))
            / len(dst_class)
        )
        p_char = (counts[src, dst] + p_class * _NUM_STATES) / (
            outgoing[src] + _NUM_STATES
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * p_class + (1 - _CLASS_SMOOTHING_WEIGHT) * p_char
        )

    return [
        estimate_prob(src, dst)
        for src in range(_NUM_STATES)
        for dst in range(_NUM_STATES)
    ]


def _find_match_spans(
    text: Column,
    kind: int,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return ``start``, ``kind`` and ``end`` for the leftmost matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = (end - length(match)).alias("start")
            span = struct(start, lit(kind).alias("kind"), end.alias("end"))
            return when(predicate(match), span)

        return let(
            when(size(matches) > 0, prefix_scan(segment_lengths, operator.add)),
            lambda ends: transform(
                matches, lambda match, i: build_span(match, ends[i + 1])
            ),
        )

    return array_compact(let(regexp_extract_all(text, lit(pattern), 0), locate_matches))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the segments outside the spans with ``mask``, using fixed-width UTF-32 for random access."""
    byte_order_mark = unhex(lit("0000FEFF"))
    segment_ends = array_append(spans["start"], length(text))

    def rebuild_text(utf32: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = concat(
                byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
            )
            return when(start <= end, decode(segment, "UTF-32"))

        segment_starts = prefix_scan(spans["end"], greatest)
        return array_join(zip_with(segment_starts, segment_ends, extract_segment), mask)

    return let(encode(text, "UTF-32"), rebuild_text)
