"""Benchmark decontamination with a prefix-filtered set join, implemented in DataFrame operations.

A *window* is a sequence of consecutive words from a benchmark item, represented as a set of
shingles at known offsets. A document can contain the window only if it contains all of those
shingles, so with shingles ordered by corpus frequency, the prefix filter needs only the rarest one.
Documents are joined on that prefix token, candidates whose window would extend past either end of
the document are dropped, and the rest are verified by exact comparison with the window.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orthant import settings
from orthant.llm.columns import column, text_or_empty
from orthant.plans.joins import join_lookup, null_safe_join
from orthant.plans.workspace import checkpoint

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_DOCUMENT_KEY = ["doc_id", "content"]
_MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's distinct windows, each a ``phrase`` with the ``item_ids`` that contain it."""

    windows: DataFrame
    shingle_sizes: list[int]
    fits_broadcast: bool

    def hint(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from the windows, if they are small enough."""
        return F.broadcast(df) if self.fits_broadcast else df

    def screen(self, shingles: DataFrame, lookup: DataFrame) -> DataFrame:
        """Prefilter ``shingles`` to those whose ``token`` may be in ``lookup``, without a shuffle.

        If the benchmark is too large to broadcast, a bounded-size Bloom filter is used instead, so
        false positives may remain. Each token sets four bits of one 64-bit word in the filter.
        """
        if self.fits_broadcast:
            return shingles.join(
                F.broadcast(lookup.select("token").distinct()), "token", "semi"
            )
        slot = F.pmod("token", F.lit(settings.broadcast_rows(lookup.sparkSession)))
        bits = F.expr(
            " | ".join(f"(1L << int((token >> {n}) & 63))" for n in (40, 46, 52, 58))
        )
        bloom = lookup.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("bits"))
        might_contain = (slot == F.col("slot")) & (
            bits.bitwiseAND(F.col("bits")) == bits
        )
        return shingles.join(F.broadcast(bloom), might_contain, "semi")


def index_benchmark(
    items: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 3,
    id_col: str = "item_id",
    text_col: str = "text",
) -> BenchmarkIndex:
    """Index all sliding windows of ``window_words`` consecutive words in ``items``.

    A shorter item yields one window, and an item without words yields none. Items that share an id
    are treated as one. An item with a null id still flags documents but is omitted from
    ``item_ids``.

    :param shingle_words: words per join token. Affects performance only, not the result.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError("shingle_words must be between 1 and window_words")
    last_start = F.greatest(F.size("words") - window_words, F.lit(0))
    windows = checkpoint(
        items.select(
            column(id_col).cast("string").alias("id"), _words(text_col).alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .groupBy(_window_phrase().alias("phrase"), "length")
        .agg(F.collect_set("id").alias("item_ids"))
    )
    n_windows, n_bytes, sizes = windows.agg(
        F.count("*"),
        F.zeroifnull(
            F.sum(F.octet_length(F.concat_ws(" " * 16, "phrase", "item_ids")))
        ),
        F.collect_set(F.least("length", F.lit(shingle_words))),
    ).first()
    rows_fit = n_windows <= settings.broadcast_rows(items.sparkSession)
    return BenchmarkIndex(
        windows, sorted(sizes) or [1], rows_fit and n_bytes <= _MAX_BROADCAST_BYTES
    )


def find_contamination(
    docs: DataFrame,
    benchmark: BenchmarkIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the words in each row of ``docs`` that are covered by a ``benchmark`` window.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. The
    output columns are ``doc_id``, ``n_words``, ``n_hit``, ``hit`` (zero-based positions of the
    matched words) and ``item_ids`` (the matched items, sorted as strings).

    Null and empty texts have no words. Ids may be null or duplicated: each row is matched on its
    own text and returned once. Other columns are ignored, and an empty benchmark matches nothing.
    """
    n_words = F.size(_words(text_col)).cast("long")
    word_counts = docs.select(
        *_document_key_columns(id_col, text_col), n_words.alias("n_words")
    )
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        _find_window_matches(docs, benchmark, id_col, text_col)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            _array_union_agg(positions).alias("hit"),
            _array_union_agg(F.col("item_ids")).alias("item_ids"),
        )
    )
    hit, item_ids = (F.coalesce(name, F.array()) for name in ("hit", "item_ids"))
    return null_safe_join(word_counts, hits, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        F.size(hit).cast("long").alias("n_hit"),
        hit.alias("hit"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: BenchmarkIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` matches, keeping all columns."""
    contaminated = (
        _find_window_matches(docs, benchmark, id_col, text_col)
        .select(*_DOCUMENT_KEY)
        .distinct()
    )
    keyed = docs.select(
        *_document_key_columns(id_col, text_col), F.struct("*").alias("document")
    )
    return join_lookup(keyed, contaminated, _DOCUMENT_KEY, "anti").select("document.*")


def _find_window_matches(
    docs: DataFrame, benchmark: BenchmarkIndex, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``start``, ``length`` and ``item_ids`` of every window match in each document."""
    tokenized = docs.select(
        *_document_key_columns(id_col, text_col), _words(text_col).alias("words")
    )
    shingles = _explode_shingles(
        tokenized.withColumn("n_words", F.size("words")), benchmark.shingle_sizes
    )
    prefixes = benchmark.hint(_prefix_tokens(shingles, benchmark))
    if benchmark.fits_broadcast:
        candidates = _filter_in_bounds(shingles.join(prefixes, "token"))
    else:
        # Shuffle only tokens and positions, then join the words back once per document.
        prefiltered = benchmark.screen(shingles.drop("words"), prefixes)
        spans = _filter_in_bounds(prefiltered.join(prefixes, "token"))
        span_set = F.collect_set(F.struct("start", "length"))
        spans = spans.groupBy(*_DOCUMENT_KEY).agg(span_set.alias("at"))
        candidates = null_safe_join(tokenized, spans, _DOCUMENT_KEY, "inner").select(
            "*", F.inline("at")
        )
    phrases = candidates.select(
        *_DOCUMENT_KEY, "start", _window_phrase().alias("phrase")
    )
    return phrases.join(benchmark.hint(benchmark.windows), "phrase")


def _prefix_tokens(corpus_shingles: DataFrame, benchmark: BenchmarkIndex) -> DataFrame:
    """Return each window's rarest shingle as ``token``, with its ``offset`` and window ``length``.

    Rows are deduplicated on all three columns. This bounds the join fan-out per document position,
    even for a token that occurs in every item.
    """
    size = F.least("length", F.lit(benchmark.shingle_sizes[-1]))
    tokenized = benchmark.windows.select(
        "phrase", "length", F.split("phrase", " ").alias("words")
    )
    shingles = (
        _explode_shingles(tokenized, benchmark.shingle_sizes)
        .filter((F.col("size") == size) & (F.col("place") + size <= F.col("length")))
        .select("phrase", "length", F.col("place").alias("offset"), "token")
    )
    frequencies = benchmark.screen(corpus_shingles, shingles).groupBy("token").count()
    frequency_order = F.struct(F.zeroifnull("count"), "token", "offset", "length")
    return checkpoint(
        shingles.join(frequencies, "token", "left")
        .groupBy("phrase")
        .agg(F.min(frequency_order).alias("rarest"))
        .select("rarest.token", "rarest.offset", "rarest.length")
        .distinct()
    )


def _explode_shingles(tokenized: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one hashed ``token`` per position (``place``) and shingle ``size``."""
    # An inner explode would make Spark add a filter that tokenizes every text a second time.
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    size = F.lit(sizes[0]) if len(sizes) == 1 else F.explode(F.lit(sizes))
    next_words = [
        F.when(F.col("size") > offset, F.get("words", F.col("place") + offset))
        for offset in range(1, sizes[-1])
    ]
    return exploded.withColumn("size", size).withColumn(
        "token", F.xxhash64("word", *next_words)
    )


def _filter_in_bounds(matches: DataFrame) -> DataFrame:
    """Keep the prefix token matches whose full window fits within the document."""
    with_start = matches.withColumn("start", F.col("place") - F.col("offset"))
    return with_start.filter("start >= 0 AND start + length <= n_words")


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        column(id_col).alias("doc_id"),
        F.xxhash64(column(text_col)).alias("content"),
    ]


def _words(text_col: str) -> Column:
    # Splitting on a single literal character is more than twice as fast as a regex split.
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        text_or_empty(text_col), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _window_phrase() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("length")))


def _array_union_agg(values: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))
