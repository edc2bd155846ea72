"""Small test corpora and helpers. All text is synthetic, including the low-quality and toxic samples."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to in a is".split()

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = "score kept key content text_hash words row rows bucket fingerprint n_tokens a.b c`d".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, words, 9):
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(9, words - start))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed).split()
    corrupted_variants = [
        [word + "$$$" for word in words],
        [word.upper() + "!!" for word in words[:30] * 4],
        [f"{word} |" for word in words if len(word) > 4],
        [word for word in words[:6] for _ in range(20)],
    ]
    return " ".join(corrupted_variants[seed % 4])


# Covers null and duplicate ids, duplicate rows, null, blank and very long texts, and non-ASCII cased letters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "o n E"),
    (6, "O n e"),
    (7, "On  e"),
    (8, "Émile É é\u00a0İ \u212a 😀 x\x1cy"),
    (9, prose(9)),
    (9, prose(9)),
    (9, prose(10)),
    (None, prose(9)),
    (None, prose(11)),
    (-(2**63), prose(12, 200_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns, each with its own name as a literal value."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_filtered(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that filtering a ``with_conflicting_columns`` result left exactly the expected rows, columns intact."""
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert Counter(map(tuple, actual.collect())) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
