"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of positional word shingles, ordered by ascending corpus
frequency. A passage that meets the containment threshold must contain one of the first few
shingles (Chaudhuri et al., "A primitive operator for similarity joins", 2006), so only that prefix
is joined with the documents. Common phrases therefore generate no candidates. If the window fits
in the document when aligned on the shared shingle, the candidate is verified word by word.

The benchmark can be any size, since only a bounded-size Bloom filter is broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwright.llm.bloom import BloomFilter
from planwright.llm.frames import null_safe_join, bind_once, row_key_columns
from planwright.llm.text import ascii_lower, words_between
from planwright.operators.joins import lookup_join
from planwright.sources.scratch import materialize

# All non-alphanumeric ASCII characters, listed individually so the class compiles to a bitset.
SEPARATORS = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment_percent: int = 100,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to each document.

    A window is ``window_words`` consecutive words of an item, or an entire shorter item. It matches
    a passage of equal length that has at least ``containment_percent`` of its shingles at the same
    positions; 100 requires identical words. ``n_hit`` counts the words in matching passages,
    ``spans`` holds their zero-based, end-exclusive word ranges, and ``item_ids`` lists the matched
    items as sorted strings.

    Null or blank documents and items have no words. Items with a null id still match but are not
    listed. Duplicate items count once, and duplicate document rows are preserved.
    """
    matches = _find_matches(docs, benchmark, window_words, containment_percent)
    n_words = F.size(words_between(F.col("text"), SEPARATORS)).cast("long")
    return null_safe_join(
        docs.withColumn("n_words", n_words), row_key_columns(), matches
    ).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "spans": F.coalesce("spans", F.array()),
            "contaminated": F.col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment_percent: int = 100,
) -> DataFrame:
    """Drop documents that ``find_contamination`` would flag and return the rest unchanged.

    Only documents whose id passes a Bloom filter of the matches enter the anti join. Most clean
    documents therefore avoid the shuffle even when the matches are too large to broadcast.
    """
    matches = _find_matches(docs, benchmark, window_words, containment_percent)
    matches = materialize(matches.select("doc_id", "text_hash"))
    id_hash = F.xxhash64("doc_id")
    bloom = BloomFilter.of(matches, id_hash)
    false_positives = null_safe_join(
        bloom.probable(docs, id_hash), row_key_columns(), matches, "left_anti"
    )
    return bloom.impossible(docs, id_hash).union(false_positives)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    """Return one row per contaminated document. Document and benchmark size bound its sets."""
    if window_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a window needs a word, and containment lies above 0 and up to 100"
        )
    windows = materialize(_benchmark_windows(benchmark, window_words, percent))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    shingles = _document_shingles(docs, sorted(widths) or [1], window_words)
    prefixes = materialize(_prefix_shingles(windows, shingles))

    start = F.col("place") - F.col("offset")
    length = F.size("window")
    passage = F.slice("context", start - F.col("context_start") + 1, length)
    matches = (
        lookup_join(
            _apply_bloom_filter(shingles, prefixes), prefixes, ["token"], "inner"
        )
        .filter(
            (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
        )
        # With where(), codegen would inline this comparison into the per-word loop and slow it.
        .select("*", F.explode(F.filter(F.array(passage), _matches_window)))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.sequence(start, start + length - 1)).alias("places"),
            F.collect_set("item_ids").alias("item_ids"),
        )
    )
    positions = _sorted_union("places")
    return matches.select(
        "doc_id",
        "text_hash",
        F.size(positions).alias("n_hit"),
        _sorted_union("item_ids").alias("item_ids"),
        bind_once(positions, _positions_to_spans).alias("spans"),
    )


def _normalized_words() -> Column:
    return words_between(ascii_lower(F.col("text")), SEPARATORS)


def _shingle_hash(words_col: str, position_col: str, width: Column) -> Column:
    """Hash the shingle at a position. A collision only adds a candidate to verify."""
    shingle_words = [
        F.when(width > i, F.get(words_col, F.col(position_col) + i))
        for i in range(SHINGLE_WORDS)
    ]
    return F.xxhash64(*shingle_words).alias("token")


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    """Return each distinct window with its item ids and the shingle count required for a match."""
    length = F.least(F.size("words"), F.lit(window_words))
    n_shingles = F.size("window") - F.col("width") + 1
    return (
        benchmark.select(
            F.col("item_id").cast("string"), _normalized_words().alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .groupBy(F.slice("words", F.col("first"), length).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
        .withColumns(
            {"n_shingles": n_shingles, "needed": F.ceil(n_shingles * percent / 100)}
        )
    )


def _document_shingles(
    docs: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Explode documents into shingles, each with enough context for any window containing it."""
    context_start = F.greatest(F.col("place") - (window_words - 1), F.lit(0))
    return (
        docs.select(
            *row_key_columns(), F.explode(F.array(_normalized_words())).alias("words")
        )
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .select(
            "doc_id",
            "text_hash",
            "place",
            _shingle_hash("words", "place", F.col("width")),
            F.size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
        )
    )


def _apply_bloom_filter(shingles: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Prefilter shingles with a Bloom filter, dropping nearly all of them before any shuffle."""
    return BloomFilter.of(window_shingles, F.col("token")).probable(
        shingles, F.col("token")
    )


def _prefix_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's rarest shingles: one more than the number of mismatches allowed."""
    window_shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    ).select("*", _shingle_hash("window", "offset", F.col("width")))
    corpus_shingles = _apply_bloom_filter(shingles.select("token"), window_shingles)
    counts = (
        corpus_shingles.union(window_shingles.select("token")).groupBy("token").count()
    )
    by_frequency = Window.partitionBy("window").orderBy("count", "token", "offset")
    return (
        window_shingles.join(counts, "token")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1)
        .drop("rank", "count")
    )


def _matches_window(passage: Column) -> Column:
    """Check whether a passage has enough of the window's shingles at the same positions."""

    def matches_at(pos: Column) -> Column:
        return F.slice(passage, pos, F.col("width")) == F.slice(
            "window", pos, F.col("width")
        )

    return F.size(F.filter(F.sequence(F.lit(1), "n_shingles"), matches_at)) >= F.col(
        "needed"
    )


def _sorted_union(sets_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(sets_col)))


def _positions_to_spans(places: Column) -> Column:
    starts = F.filter(places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1))
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
