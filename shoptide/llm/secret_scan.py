"""Detect credentials in text, using a random forest to filter out false positives.

A deliberately permissive regex extracts candidates: private keys, assigned or named values, user
passwords and long tokens. Most matches are hashes, IDs, placeholders or ordinary words. A random
forest classifies each candidate by its length, character class transitions, dictionary coverage,
document path and surrounding words.

The scan is a single projection of built-in functions, with no shuffles or Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shoptide.llm import secret_words
from shoptide.llm.columns import as_column, temp_column_name, sanitize_text
from shoptide.llm.forest import Forest
from shoptide.sinks.tables import materialize

# All unbounded quantifiers are possessive (no backtracking), keeping the scan linear on any input.
_CANDIDATE_PATTERN = r"""(?x) (?<![A-Za-z0-9_]) (?:
    # A private key, with its headers
    -----BEGIN [A-Z\x20]{1,16} PRIVATE\x20KEY [A-Z\x20]{0,6} -----
        (?: \s*+ [A-Z][A-Za-z-]{1,16} :\x20 [^\n]{0,200}+ ){0,4}+ [A-Za-z0-9+/=\s\\]*+
        (?: -----END [A-Z\x20]{1,36} ----- )?
    # The password of user:password@host
  | (?<=\w:) [^\s:/@"'`<>]{4,}+ (?=@\w)
    # All that is quoted and assigned to the name of a credential, whatever symbols it has
  | (?<=["'`]) (?<=(?i:SECRET_NAME) ["']? \x20{0,4} [=:]>? \x20{0,4} (["'`]))
        (?:(?!\1)[^\s\\]){6,128}+ (?=\1)
    # A long token with a digit or an inner capital, unless it is either side of an assignment
  | (?<![+-]) (?=[\w+/-]{16}) (?=.[a-z_+/-]{0,64}+[A-Z0-9])
        (?![\w+/-]{1,128}+\x20?[=:]\x20?[^\s=]{6}) (?<![=:]|[=:]["'\x20]|[=:>]\x20["'])
        [\w+/-]++ (?:\.[\w-]{8,}+){0,4}+ ={0,2}+
    # An assigned value, unless it is a url or assigns a credential itself; those are searched
  | (?<=[=:]|[=:]["'\x20]|[=:>]\x20["']) (?!//|=|[a-z][a-z0-9+:]{1,20}://)
        (?![\w.-]{0,64}?(?i:SECRET_NAME)=[^\s=]) [^\s"'`,;<>&()]{6,}+
    # A value with a digit or a symbol after the name of a credential, as in options, calls and XML
  | (?=[A-Za-z]{0,32}+[0-9!\#@]) (?=\S{6})
        (?<=(?:(?<![a-z])|(?=[A-Z])) (?i:SECRET_NAME) (?:\x20is)? [\x20\t"'=:>,(\]]{1,16})
        [^\s"'`,;<>&()]{6,}+
)""".replace("SECRET_NAME", "|".join(secret_words.SECRET_NAMES))
# Number of context characters captured before and after a candidate.
_BEFORE, _AFTER = 40, 20

_CHAR_CLASS_RUN_PATTERN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_ASSIGNMENT_PATTERN = r"""[=:]>?[ \t]*["']?$"""
# Text allowed between a name and its value, such as the auth scheme in an HTTP header.
_AFTER_NAME_PATTERN = r"(?: is|\W{1,4}(?:basic|value))?[^\w\n.]{1,16}$"
_URL_USER_PATTERN = r"://[^\s/]*:$"
_USER_OPTION_PATTERN = r"""\s(?:-u|--user|--proxy-user)[ =]["']?[^\s:]+:$"""
_PLACEHOLDER_PATTERN = r"^[$%<{\[]|\*\*\*|\.\.\.|^\w+\.\w+[.\[]"


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build the feature vector for a ``value`` and its ``before`` and ``after`` context."""
    value = finding["value"]
    length = greatest(F.length(finding["value"]), lit(1))
    before = lower(finding["before"])
    after = lower(finding["after"])

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def follows_keyword(words: Sequence[str]) -> Column:
        return before.rlike(_regex_alternation(words) + _AFTER_NAME_PATTERN)

    def is_near_keyword(words: Sequence[str]) -> Column:
        return concat_ws(" ", before, after).rlike(
            f"(?<![a-z]){_regex_alternation(words)}(?![a-z])"
        )

    in_url = before.rlike(_URL_USER_PATTERN) & after.startswith("@")
    features = {
        "length": length,
        "transitions": (regexp_count(value, lit(_CHAR_CLASS_RUN_PATTERN)) - 1) / length,
        "variety": size(array_distinct(split(value, ""))),
        "digits": match_ratio(value, "[0-9]+"),
        "capitals": match_ratio(value, "[A-Z]+"),
        "punctuation": match_ratio(value, r"[^\p{L}0-9]+"),
        "hex_digits": match_ratio(value, "[0-9a-fA-F]+"),
        "dictionary_coverage": match_ratio(
            lower(value), _regex_alternation(dictionary)
        ),
        "has_issuer_prefix": value.rlike(
            "^" + _regex_alternation(secret_words.ISSUER_PREFIXES)
        ),
        "is_template": value.rlike(_PLACEHOLDER_PATTERN),
        "in_sample_path": lower(path).rlike(
            _regex_alternation(secret_words.SAMPLE_PATHS)
        ),
        "in_settings_path": lower(path).rlike(
            _regex_alternation(secret_words.CONFIG_PATHS)
        ),
        "is_assigned": before.rlike(_ASSIGNMENT_PATTERN),
        "follows_user": in_url | before.rlike(_USER_OPTION_PATTERN),
        "named_secret": follows_keyword(secret_words.SECRET_NAMES),
        "named_harmless": follows_keyword(secret_words.HARMLESS_NAMES),
        "near_secret_word": is_near_keyword(secret_words.SECRET_NAMES),
        "near_harmless_word": is_near_keyword(secret_words.HARMLESS_NAMES),
    }
    return array(*(feature.cast("double") for feature in features.values()))


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def train_secret_model(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = secret_words.DICTIONARY,
    most_examples: int = 100_000,
    trees: int = 31,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on labeled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    :func:`extract_candidates_for_labeling` extracts candidates from a corpus in this format. Use
    :func:`.secret_examples.starter_findings` until labeled data is available. At most
    ``most_examples`` rows are sampled by hash. Unlabeled rows are ignored and other nulls are
    treated as empty strings. Raises ``ValueError`` unless both classes are present.
    """
    finding = struct(
        sanitize_text("value").alias("value"),
        right(sanitize_text("before"), lit(_BEFORE)).alias("before"),
        left(sanitize_text("after"), lit(_AFTER)).alias("after"),
    )
    labeled_df = findings.select(
        finding.alias("finding"),
        sanitize_text("path").alias("path"),
        col("is_secret").cast("int").alias("label"),
    ).filter("label IS NOT NULL")
    sampled_df = labeled_df.orderBy(xxhash64(lit(seed), *labeled_df.columns)).limit(
        most_examples
    )
    features = _extract_features(col("finding"), col("path"), dictionary)
    train_df = materialize(
        sampled_df.select(features.alias("features"), "label"), "findings"
    )
    if train_df.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false positives")
    # Coalesce the bounded sample to one partition so training is reproducible on any cluster.
    return SecretModel(
        Forest.fit(train_df.coalesce(1), trees, depth, seed), tuple(dictionary)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan, doubling the stride each step."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    exponents = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(exponents, numbers, scan_step)


def _split_on_candidates(text: Column) -> Column:
    """Split text into candidate ``values`` and the ``gaps`` before, between and after them."""

    def build_segments(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, _CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return struct(values.alias("values"), gaps.alias("gaps"))

    return _let(regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), build_segments)


def _candidates_with_context(cut: Column) -> Column:
    """Return each candidate's ``start`` offset, ``value``, and ``before`` and ``after`` context.

    ``cut`` is the output of :func:`_split_on_candidates`. The ``before`` context can span the
    previous candidate, which is often the value's name.
    """
    values, gaps = cut["values"], cut["gaps"]

    def take_suffix(text: Column) -> Column:
        return right(text, lit(_BEFORE))

    def build_candidate(end_offset: Column, i: Column) -> Column:
        preceding_parts = get(gaps, i - 1), get(values, i - 1), gaps[i]
        return struct(
            (end_offset - F.length(values[i])).alias("start"),
            values[i].alias("value"),
            take_suffix(concat_ws("", *map(take_suffix, preceding_parts))).alias(
                "before"
            ),
            left(gaps[i + 1], lit(_AFTER)).alias("after"),
        )

    offset_deltas = transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return transform(_prefix_sums(offset_deltas), build_candidate)


def extract_candidates_for_labeling(
    documents: DataFrame, *, text: Column | str = "text", path: Column | str = "source"
) -> DataFrame:
    """Return one row per candidate.

    The columns are ``doc_id``, ``path``, ``start``, ``value``, ``before`` and ``after``.
    """
    candidates = _let(
        _split_on_candidates(sanitize_text(text)), _candidates_with_context
    )
    return documents.select("doc_id", as_column(path).alias("path"), inline(candidates))


def with_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    text: Column | str = "text",
    path: Column | str = "source",
    least_score: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan each full text and add ``n_candidates``, ``n_secrets``, ``secrets`` and ``redacted``.

    A candidate is a secret if the fraction of trees voting for it is at least ``least_score``.
    ``secrets`` lists each secret's ``start`` (zero-based, in code points), ``length`` and
    ``score``, but not its value. ``redacted`` is the text with each secret replaced by ``mask``.
    ``path`` identifies the document's origin: a file path, URL or source name.

    Null text has no candidates and stays null, and a null path is treated as empty. Rows are
    scanned independently, so duplicates get the same result and empty input yields empty output.
    """
    result_col = temp_column_name()
    scanned_df = _with_scan_results(
        documents, result_col, model, text, path, least_score, mask
    )
    fields = scanned_df.schema[result_col].dataType.names
    return scanned_df.withColumns(
        {field: col(result_col)[field] for field in fields}
    ).drop(result_col)


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    path: Column | str = "source",
    least_score: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Redact the ``text`` column as in :func:`with_secrets`, leaving other columns unchanged."""
    result_col = temp_column_name()
    scanned_df = _with_scan_results(
        documents, result_col, model, "text", path, least_score, mask
    )
    return scanned_df.withColumn("text", col(result_col)["redacted"]).drop(result_col)


def _with_scan_results(
    documents: DataFrame,
    result_col: str,
    model: SecretModel,
    text: Column | str,
    path: Column | str,
    least_score: float,
    mask: str,
) -> DataFrame:
    """Add the scan results as the struct ``result_col``, built from chained temporary columns."""
    temp_cols = [
        f"{result_col}_{step}" for step in ("cut", "found", "features", "scores")
    ]
    segments, candidates, _, scores = map(col, temp_cols)

    def build_scored_span(candidate: Column, score: Column) -> Column:
        length = F.length(candidate["value"])
        return struct(
            candidate["start"].alias("start"),
            length.alias("length"),
            score.alias("score"),
        )

    def mask_if_secret(value: Column, score: Column) -> Column:
        return when(score >= least_score, mask).otherwise(value)

    secrets = F.filter(
        zip_with(candidates, scores, build_scored_span),
        lambda span: span["score"] >= least_score,
    )
    redacted_parts = zip_with(
        segments["gaps"],
        zip_with(segments["values"], scores, mask_if_secret),
        lambda gap, value: concat_ws("", gap, value),
    )
    step_exprs = (
        _split_on_candidates(sanitize_text(text)),
        _candidates_with_context(segments),
        transform(
            candidates,
            lambda candidate: _extract_features(
                candidate, sanitize_text(path), model.dictionary
            ),
        ),
        expr(f"transform({temp_cols[2]}, features -> {model.forest.vote_share})"),
        struct(
            size(candidates).alias("n_candidates"),
            size(secrets).alias("n_secrets"),
            secrets.alias("secrets"),
            when(as_column(text).isNotNull(), array_join(redacted_parts, "")).alias(
                "redacted"
            ),
        ),
    )
    for step, step_expr in zip([*temp_cols, result_col], step_exprs, strict=True):
        documents = documents.withColumn(step, step_expr)
    return documents.drop(*temp_cols)
