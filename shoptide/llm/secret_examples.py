"""Synthetic labelled findings for training an initial secret model before real labels exist.

Values are generated from hashes in the formats of credentials and common false positives, then
placed in the context where each typically appears. None of them are real credentials.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shoptide.llm import secret_words

_HEX = string.digits + "abcdef"
_ALPHANUMERIC = string.digits + string.ascii_letters
_PATHS = (
    "",
    "web",
    "src/main.py",
    "https://example.org/post",
    "config/prod.yaml",
    ".env",
    "tests/fixtures.py",
    "docs/readme.md",
    "package.lock",
)
# Key-value separators used in config files, code, markup and command lines.
_SEPARATORS = (
    "=",
    "=",
    " = ",
    ": ",
    '="',
    ' = "',
    " = '",
    '": "',
    ': "',
    "    = ",
    ":\t",
    "', '",
    "'] = '",
    ">",
    " ",
)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"


def _sql_concat(*parts: str) -> str:
    return f"concat({', '.join(parts)})"


class _RandomSqlGenerator:
    """Builds SQL for random strings. Each call uses a new salt and is deterministic per ``id``."""

    def __init__(self) -> None:
        self._salts = count()

    def below(self, bound: int, extra_salt: str = "0") -> str:
        return f"CAST(pmod(xxhash64(id, {next(self._salts)}, {extra_salt}), {bound}) AS INT)"

    def either(self, *choices: str) -> str:
        return f"elt(1 + {self.below(len(choices))}, {', '.join(choices)})"

    def word(self, words: Sequence[str] = secret_words.DICTIONARY) -> str:
        return f"array({', '.join(map(_sql_literal, words))})[{self.below(len(words))}]"

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        length = (
            f"{min_length} + {self.below((max_length or min_length) - min_length + 1)}"
        )
        char_expr = (
            f"substr({_sql_literal(alphabet)}, 1 + {self.below(len(alphabet), 'i')}, 1)"
        )
        return f"array_join(transform(sequence(1, {length}), i -> {char_expr}), '')"


def _build_vocabulary(rng: _RandomSqlGenerator) -> dict[str, str]:
    """Return SQL for the per-row words and tokens that make up a finding's value and context."""
    pseudoword_letters = "aaeeiioubcdfghlmnrrsstt"
    return {
        **{name: rng.word() for name in ("first", "second", "third")},
        **{
            name: rng.either(rng.word(), rng.characters(pseudoword_letters, 2, 12))
            for name in ("earlier", "previous", "following")
        },
        "compound": rng.characters(pseudoword_letters, 6, 26),
        "secret_name": rng.word(secret_words.SECRET_NAMES),
        "harmless_name": rng.word(secret_words.HARMLESS_NAMES),
        "owner": rng.word(["", "", "", "api_", "access_", "db_", "client-", "app."]),
        "sign": rng.word(_SEPARATORS),
        "digits": rng.characters(string.digits, 1, 4),
        "hex": rng.either(rng.characters(_HEX, 12, 24), rng.characters(_HEX, 24, 64)),
        "uuid": "concat_ws('-', {})".format(
            ", ".join(rng.characters(_HEX, length) for length in (8, 4, 4, 4, 12))
        ),
        "random": rng.either(
            rng.characters(_ALPHANUMERIC, 16, 48),
            rng.characters(_ALPHANUMERIC + "+/", 32, 88),
        ),
        "path": rng.word(_PATHS),
    }


def _build_finding_templates(
    rng: _RandomSqlGenerator,
) -> list[tuple[str, str, str, str]]:
    """Return ``(label, before, value, after)`` SQL expressions for each type of finding."""
    prose = "concat(earlier, ' ', previous, ' ')"
    after = _sql_concat(rng.word([" ", '" ', "\n", '",\n', ". "]), "following")

    def build_assignment(name: str) -> str:
        key = f"concat(owner, {name})"
        return _sql_concat(
            "earlier", rng.word([" ", "\n"]), rng.either(key, f"upper({key})"), "sign"
        )

    def build_mention(name: str) -> str:
        return _sql_concat("earlier", "' '", name, rng.word([" ", " is ", ": "]))

    secret_context = build_assignment("secret_name")
    neutral_context = build_assignment("compound")
    harmless_context = rng.either(
        build_assignment("harmless_name"), build_mention("harmless_name")
    )
    non_secret_context = rng.either(prose, neutral_context, harmless_context)
    any_context = rng.either(
        prose, prose, secret_context, neutral_context, harmless_context
    )
    url_context = _sql_concat(
        rng.word(["postgres://", "https://", "redis://"]), "previous", "':'"
    )
    cli_context = _sql_concat(
        "earlier", rng.word([" -u ", " --user "]), "previous", "':'"
    )
    host = "concat('@', following, '.example.org')"

    cloud_key = _sql_concat(
        rng.word(["AKIA", "ASIA"]),
        rng.characters(string.ascii_uppercase + "234567", 16),
    )
    api_token = _sql_concat(
        rng.word(secret_words.ISSUER_PREFIXES), rng.either("random", "hex")
    )
    private_key = _sql_concat(
        "'-----BEGIN PRIVATE KEY-----\n'", rng.characters(_ALPHANUMERIC, 60, 400)
    )
    random_token = rng.either("hex", "hex", "upper(hex)", "random", "random", "uuid")
    password = rng.either(
        rng.characters(_ALPHANUMERIC + "!#@", 8, 20),
        _sql_concat("initcap(left(compound, 9))", "digits", rng.word(["", "!", "#"])),
    )
    complex_password = rng.characters(_ALPHANUMERIC + "!#$%&()*,;<>@^", 8, 32)
    quoted_context = _sql_concat(
        "earlier", "' '", "owner", "secret_name", rng.word(['="', ' = "', ': "'])
    )
    placeholder = rng.either(
        "concat('your_', secret_name, '_here')",
        "upper(concat('$', '{', first, '_', secret_name, '}'))",
        "upper(concat(first, '_', secret_name))",
        "concat('<', first, '-', secret_name, '>')",
        "concat(first, '.', second, '.', secret_name)",
        "concat(first, second)",
        f"repeat({rng.word(['x', 'X', '*', '0'])}, 6 + {rng.below(30)})",
        "concat(first, '...')",
    )
    masked = _sql_concat(
        rng.word(secret_words.ISSUER_PREFIXES), f"repeat({rng.word('xX0')}, 24)"
    )
    identifier = rng.either(
        "concat(first, initcap(second), initcap(third), digits)",
        "concat_ws('_', first, second, digits, third)",
        "concat_ws('/', first, second, concat('v', digits), third)",
        "concat_ws('-', compound, second, digits)",
        _sql_concat("first", "digits", rng.word([".crt", ".json", ".pem", ".txt"])),
        "concat(left(compound, 7), '.', digits, '@', second, '.example.org')",
    )
    word = rng.either(
        "compound", "upper(compound)", "initcap(compound)", "compound || digits"
    )
    number = rng.either(
        rng.characters(string.digits, 10, 22),
        "concat_ws('-', '2024', digits, digits, digits)",
    )
    is_sample_path = f"path RLIKE '{'|'.join(secret_words.SAMPLE_PATHS)}'"
    return [
        ("true", any_context, cloud_key, after),
        ("true", any_context, rng.either(api_token, api_token, private_key), after),
        ("true", secret_context, random_token, after),
        (
            "true",
            rng.either(secret_context, build_mention("secret_name")),
            random_token,
            after,
        ),
        ("true", secret_context, password, after),
        (
            "true",
            quoted_context,
            complex_password,
            _sql_concat(_sql_literal('" '), "following"),
        ),
        ("true", url_context, rng.either(password, random_token), host),
        ("true", cli_context, rng.either(password, random_token), after),
        (f"NOT {is_sample_path}", secret_context, "concat(first, digits)", after),
        (
            "false",
            rng.either(secret_context, secret_context, neutral_context),
            placeholder,
            after,
        ),
        ("false", url_context, placeholder, host),
        ("false", cli_context, rng.either(placeholder, "compound"), after),
        ("false", any_context, rng.either(masked, identifier, identifier), after),
        ("false", harmless_context, random_token, after),
        ("false", non_secret_context, random_token, after),
        ("false", any_context, word, after),
        ("false", non_secret_context, rng.either(number, word), after),
        (
            "false",
            build_mention("secret_name"),
            rng.either(number, "compound", "first"),
            after,
        ),
    ]


def starter_findings(
    spark: SparkSession, size: int = 7_000, first: int = 0
) -> DataFrame:
    """Generate ``size`` deterministic findings for :func:`.secret_scan.train_secret_model`.

    Row ids start at ``first``; use a non-overlapping range to generate a held-out set.
    """
    rng = _RandomSqlGenerator()
    vocabulary_exprs = [
        f"{sql} AS {name}" for name, sql in _build_vocabulary(rng).items()
    ]
    finding_exprs = [
        f"struct({label} AS is_secret, {before} AS before, {value} AS value, {after} AS after)"
        for label, before, value, after in _build_finding_templates(rng)
    ]
    cases = " ".join(f"WHEN {i} THEN {expr}" for i, expr in enumerate(finding_exprs))
    return (
        spark.range(first, first + size, numPartitions=1)
        .selectExpr("id", *vocabulary_exprs)
        .selectExpr(
            "path", f"inline(array(CASE id % {len(finding_exprs)} {cases} END))"
        )
    )
