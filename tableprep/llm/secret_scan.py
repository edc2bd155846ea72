"""Find credentials in texts: those of a known form by pattern, and any other by its randomness.

Every long run of the characters that encodings use is a candidate and goes through the ``randomness`` battery. The
Benjamini-Hochberg procedure then discovers the candidates that have structure, and the rest are reported. A false
discovery is thus a real secret that was dismissed. The procedure runs over the whole corpus, but apart for each
encoding and class of length. The tests are far sharper on long strings, and most candidates are short words, so one
shared threshold would let those decide for all.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.batches import map_texts
from tableprep.llm.documents import ROW_KEY, texts_of
from tableprep.llm.randomness import combined_p_value, infer_encoding
from tableprep.operators.joins import attach
from tableprep.sources.scratch import materialize

# Known forms: a value assigned to a telling name, an access key id, and a long hexadecimal number.
_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SHORTEST_VALUE = 8
_FORMS = {"access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}

KNOWN_KINDS = ("assign", *_FORMS)
RANDOM = "random"

_FINDINGS = "array<struct<kind: string, start: long, end: long, encoding: string, p_value: double>>"
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
    }
)

# P-values are rounded up to a grid, on which the procedure needs a histogram and no sort of all candidates.
_STEPS_PER_DECADE = 50
_SMALLEST_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, shortest: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Give each row its ``secrets``, in the order of their start and then of their kind; there may be none.

    A secret has a ``kind``, one of ``KNOWN_KINDS`` or else ``RANDOM``, and a ``start`` and ``end`` in code points from
    0, the end excluded. Those of one kind don't overlap. A random one has at least ``shortest`` characters and also
    an ``encoding`` and a ``p_value``; it is left out if it lies within one of a known kind. Candidates in repeated
    rows count each time, and those with equal p-values share their fate. Null and empty texts have no secrets.
    Ids may be null or repeated. Long texts are read whole, other columns are ignored, and an empty table gives no rows.
    """
    if shortest < 2:
        raise ValueError("shortest must be at least 2")
    findings = map_texts(F.col("text"), lambda texts: _scan(texts, shortest), _FINDINGS)
    scanned = materialize(texts_of(docs).select(*ROW_KEY, findings.alias("secrets")))
    candidates = scanned.select(F.explode("secrets").alias("one")).filter(
        F.col("one.kind") == RANDOM
    )
    graded = candidates.select(
        _stratum(F.col("one")).alias("stratum"),
        _surprise(F.col("one")).alias("surprise"),
    )
    cutoffs = _dismissal_cutoffs(graded, false_discovery_rate)
    by_stratum = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"),
        F.lit(list(cutoffs.values())).cast("array<long>"),
    )

    def stands(finding: Column) -> Column:
        return F.coalesce(
            _surprise(finding) < F.try_element_at(by_stratum, _stratum(finding)),
            F.lit(True),
        )

    return scanned.withColumn("secrets", F.filter("secrets", stands))


def redact_secrets(
    docs: DataFrame, found: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """The ``doc_id`` and ``text`` of each row, with one mask for each stretch of the secrets that were ``found``."""

    def masked(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [mask.join(_between(text, spans or [])) for text, spans in pairs],
            pa.string(),
        )

    leaks = found.filter(F.size("secrets") > 0).dropDuplicates(ROW_KEY)
    text = F.arrow_udf(masked, "string")(F.make_valid_utf8("text"), F.col("secrets"))
    return attach(texts_of(docs), leaks, ROW_KEY, match_nulls=True).select(
        "doc_id", text.alias("text")
    )


def _scan(texts: pa.Array, shortest: int) -> pa.Array:
    run = f"[A-Za-z0-9+/_-]{{{shortest},}}"
    # Most texts have nothing of the sort, which Arrow's matcher sees far sooner than Python's.
    worth_a_look = pc.match_substring_regex(
        texts, "|".join([f"(?i:{_NAMES})", *_FORMS.values(), run])
    ).to_pylist()
    found = [
        _findings(text.as_py(), run) if look else []
        for text, look in zip(texts, worth_a_look)
    ]
    return pa.array(found, pa.list_(_FINDING))


def _findings(text: str, run: str) -> list[tuple]:
    known = [
        ("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _SHORTEST_VALUE
    ]
    known += [
        (kind, *match.span())
        for kind, form in _FORMS.items()
        for match in re.finditer(form, text)
    ]
    covered = bytearray(len(text))
    for _, start, end in known:
        covered[start:end] = b"\1" * (end - start)
    findings = [(*finding, None, None) for finding in known]
    for match in re.finditer(run, text):
        if not all(covered[match.start() : match.end()]) and (
            encoding := infer_encoding(match[0])
        ):
            findings.append(
                (RANDOM, *match.span(), encoding, combined_p_value(match[0], encoding))
            )
    return sorted(findings, key=lambda finding: finding[1])


def _stratum(finding: Column) -> Column:
    """The encoding and the class of length, two to each doubling. It is null for a known kind."""
    return F.concat(
        finding["encoding"],
        F.lit(":"),
        F.floor(2 * F.log2(finding["end"] - finding["start"])),
    )


def _surprise(finding: Column) -> Column:
    """How many steps of the grid the p-value lies below 1."""
    return F.floor(
        -_STEPS_PER_DECADE
        * F.log10(F.greatest(finding["p_value"], F.lit(_SMALLEST_P_VALUE)))
    )


def _dismissal_cutoffs(graded: DataFrame, rate: float) -> dict[str, int]:
    """For each stratum with a discovery, the least ``surprise`` that is one. There are at most 62 per encoding."""
    stratum = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum.orderBy(F.desc("surprise"))) / F.sum(
        "count"
    ).over(stratum)
    histogram = (
        graded.groupBy("stratum", "surprise")
        .count()
        .withColumn("rank_share", rank_share)
    )
    discovered = histogram.filter(
        F.pow(10.0, -F.col("surprise") / _STEPS_PER_DECADE)
        <= rate * F.col("rank_share")
    )
    return dict(discovered.groupBy("stratum").agg(F.min("surprise")).collect())


def _between(text: str, spans: list[dict]) -> Iterator[str]:
    """The parts of a text before, between and after sorted spans, which may overlap."""
    position = 0
    for number, span in enumerate(spans):
        if number == 0 or span["start"] > position:
            yield text[position : span["start"]]
        position = max(position, span["end"])
    yield text[position:]
