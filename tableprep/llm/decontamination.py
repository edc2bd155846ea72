"""Detect overlap between training documents and a benchmark using winnowing (Schleimer et al., 2003).

Every n-gram of ``gram_words`` words is hashed, and the minimum hash in each window of ``window_words`` words is its
*fingerprint*. Adjacent windows usually share a fingerprint, so few are retained. Identical windows always have the same
fingerprint, so no overlap of at least one window is missed. Document fingerprints are joined with benchmark
fingerprints. Each match is expanded to the windows it represents, these are verified word for word, and overlapping
windows are merged into spans. The implementation uses only Spark's built-in functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.documents import ROW_KEY, select_texts, text_or_empty, exclude_rows
from tableprep.operators.bitmaps import build_bitmap, filter_by_bitmap
from tableprep.operators.joins import join_lookup, force_shuffle_join
from tableprep.sources.scratch import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Report ``find_benchmark_overlaps`` and ``n_words`` for every row. Clean rows have no hits, spans or items.

    Null and empty texts have no words. Each row is evaluated on its own text, and hash ties in a window lose no matches.
    Ids may be null or duplicated. Texts aren't truncated, other columns are ignored, and empty input returns no rows.
    """
    word_counts = select_texts(docs).select(
        *ROW_KEY, F.size(_words(F.col("text"))).cast("long").alias("n_words")
    )
    report = join_lookup(
        word_counts,
        find_benchmark_overlaps(docs, benchmark, window_words, gram_words),
        ROW_KEY,
        match_nulls=True,
    )
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    return report.withColumns({"n_hit": F.zeroifnull("n_hit"), **array_columns})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop rows that share a passage with the benchmark, preserving all columns."""
    return exclude_rows(
        docs, find_benchmark_overlaps(docs, benchmark, window_words, gram_words)
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return one row per document that contains a window of a benchmark item (``item_id``, ``text``).

    ``n_hit`` counts the words covered by any match, ``spans`` holds their positions as zero-based, end-exclusive
    ranges, and ``item_ids`` lists the matched items as sorted strings. ASCII punctuation and ASCII case are ignored.

    An item shorter than a window is a single window; null texts and texts without words have no windows. Items with a
    null id can match but aren't listed, and duplicate ids are listed once. An empty benchmark matches nothing.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be from 1 to window_words")
    windows = materialize(_item_windows(benchmark, window_words, gram_words))
    lengths = sorted(
        length for (length,) in windows.select("length").distinct().collect()
    ) or [window_words]
    # The benchmark may be too large to broadcast, but its bitmap never is. Prefilter so few non-matches are shuffled.
    fingerprint = F.col("fingerprint")
    candidates = filter_by_bitmap(
        _document_fingerprints(docs, lengths, gram_words),
        fingerprint,
        build_bitmap(windows, fingerprint),
    )
    hits = join_lookup(
        candidates,
        windows.select("length", "fingerprint").distinct(),
        ["length", "fingerprint"],
        "semi",
    )

    offsets = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("length")))
    expanded = hits.withColumn("shift", offsets).select(
        *ROW_KEY,
        "fingerprint",
        F.struct((F.col("start") + F.col("shift")).alias("start"), "length").alias(
            "place"
        ),
        _extract_passage("context", F.col("shift")),
    )
    verified = join_lookup(
        force_shuffle_join(expanded),
        windows.drop("length"),
        ["fingerprint", "passage"],
        "inner",
    )
    overlaps = verified.groupBy(*ROW_KEY).agg(
        _covered_word_positions(F.collect_set("place")).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return overlaps.select(
        *ROW_KEY,
        F.size("hit").cast("long").alias("n_hit"),
        _positions_to_spans("hit"),
        "item_ids",
    )


def _words(text: Column) -> Column:
    # Split on a single literal character to bypass the regex engine, which is several times slower.
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _extract_passage(words_col: str, start: Column) -> Column:
    return F.concat_ws(" ", F.slice(words_col, start + 1, F.col("length"))).alias(
        "passage"
    )


def _winnow_windows(df: DataFrame, lengths: Column, gram_words: int) -> DataFrame:
    """Return one row per sliding window over ``words`` for each length, with its ``start`` and ``fingerprint``.

    ``is_selected`` is false for windows that only inherit the previous window's fingerprint.
    """
    df = df.withColumn("length", F.explode(lengths)).filter(
        F.col("length").between(1, F.size("words"))
    )
    # A window shorter than ``gram_words`` is a single n-gram. It is padded with nulls, which xxhash64 ignores.
    gram_size = F.least(F.col("length"), F.lit(gram_words))
    gram_hashes = F.transform(
        F.sequence(F.lit(0), F.size("words") - gram_size),
        lambda i: F.xxhash64(
            *(
                F.when(gram_size > offset, F.get("words", i + offset))
                for offset in range(gram_words)
            )
        ),
    )
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    start = F.col("start")
    width = F.col("length") - gram_size + 1
    fingerprint = F.col("fingerprint")
    min_hash = F.array_min(F.slice("grams", start + 1, width))
    windows = (
        df.withColumn("grams", gram_hashes)
        .withColumn("start", starts)
        .withColumn("fingerprint", min_hash)
    )
    incoming_is_min = F.get("grams", start + width - 1) == fingerprint
    outgoing_was_min = F.get("grams", start - 1) <= fingerprint
    return windows.withColumns(
        {
            "is_selected": (start == 0) | incoming_is_min | outgoing_was_min,
            "width": width,
        }
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(text_or_empty()).alias("words")
    )
    windows = _winnow_windows(
        items, F.array(F.least(F.size("words"), F.lit(window_words))), gram_words
    )
    return windows.select(
        "item_id", "length", "fingerprint", _extract_passage("words", F.col("start"))
    ).distinct()


def _document_fingerprints(
    docs: DataFrame, lengths: list[int], gram_words: int
) -> DataFrame:
    """Return each selected fingerprint with its ``context``: the words of all windows that may inherit it."""
    tokenized = select_texts(docs).select(
        *ROW_KEY, _words(F.col("text")).alias("words")
    )
    selected = _winnow_windows(tokenized, F.lit(lengths), gram_words).filter(
        "is_selected"
    )
    context = F.slice("words", F.col("start") + 1, F.col("length") + F.col("width") - 1)
    return selected.select(
        *ROW_KEY, "length", "start", "fingerprint", context.alias("context")
    )


def _covered_word_positions(windows: Column) -> Column:
    ranges = F.transform(
        windows,
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    return F.sort_array(F.array_distinct(F.flatten(ranges)))


def _positions_to_spans(positions_col: str) -> Column:
    """Merge runs of consecutive positions in a sorted array into end-exclusive spans."""
    run_starts = F.filter(
        positions_col,
        lambda position, i: ~F.get(positions_col, i - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions_col,
        lambda position, i: ~F.get(positions_col, i + 1).eqNullSafe(position + 1),
    )
    spans = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return spans.alias("spans")
