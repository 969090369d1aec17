"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptide.llm.columns import WORD_PATTERN

SYLLABLES = {
    "en": "th he in er an re on at en nd wh sh ing ly".split(),
    "de": "sch ein ung ver ge be keit ä ö ü ß pf tz ach".split(),
    "el": "ος και τη πο λα μεν ει ου να".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  spaces   in\u00a0odd \u2003 places \x1c \x85 ",
    "line\n\nline\r\nline\n",
    "ÄÖÜ ΟΔΟΣ İ ﬁ e\u0301 \u0301 你好，世界 🙂👍🏽 \U0010ffff \x00 ▁mark▁",
    "it's <|endoftext|> 12 345 <s> #*$%&|<>",
    "123 456 !?",
]

# Names that collide with the operators' temporary columns, plus some that are hard to quote.
CONFLICTING_COLUMNS = (
    "key value label count first own rank level weight size features cut found bin stratum "
    "copy x _0 lookup_key a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate lines of random pseudo-words from the syllables of ``lang``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Create a DataFrame of ``texts``. ``doc_id`` counts from 0 unless given in ``columns``."""
    data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": None,
        "source": None,
    } | columns
    arrow_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    arrays = {
        name: pa.array(
            [None] * len(texts) if values is None else values, arrow_types.get(name)
        )
        for name, values in data.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which an operator must pass through unchanged."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
