"""Detect benchmark contamination in training documents by winnowing.

Only the smallest k-gram hash in each sliding window is kept (Schleimer, Wilkerson and Aiken,
2003). Two texts that share a whole window therefore share a fingerprint inside it. Each
fingerprint match is extended word by word in both directions, so hash collisions cause no false
positives and no shared window is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    isnotnull,
    least,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.frames import (
    SIEVE_BITS,
    document_key,
    indexes,
    split_by_bloom_filter,
    materialise,
    total,
    unique_column_name,
)
from ledgerloom.llm.words import count_normalized_words, tokenize_words

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Find every run of ``window_words`` shared words, using n-grams of ``gram_words`` words.

    Before the join, document fingerprints are prefiltered with a broadcast Bloom filter of at most
    ``2 ** filter_bits`` cells, regardless of benchmark size. Only ``window_words`` affects the
    results.
    """

    window_words: int = 10
    gram_words: int = 5
    filter_bits: int = SIEVE_BITS

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "a gram needs at least one word and must fit into a window"
            )

    def fingerprints(self, texts: DataFrame) -> DataFrame:
        """Explode ``words`` into selected n-grams with their fingerprint, position and context."""
        words = col("words")
        grams = col("grams")
        position = col("position")
        max_offset = self.window_words - self.gram_words

        def hash_gram(index: Column) -> Column:
            return xxhash64(
                *(get(words, index + offset) for offset in range(self.gram_words))
            )

        def pack_hash_and_position(index: Column) -> Column:
            # Store the position in the low bits so it can be read from the minimum; leftmost wins ties.
            return (
                hash_gram(index)
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(index.cast("long"))
            )

        def window_minimum(index: Column) -> Column:
            window_grams = [
                get(grams, index + offset) for offset in range(max_offset + 1)
            ]
            return least(*window_grams) if max_offset else window_grams[0]

        lookback = least(position, lit(max_offset))
        selected_grams = array_distinct(
            transform(indexes(size(grams) - max_offset), window_minimum)
        )
        return (
            texts.withColumn(
                "grams",
                transform(
                    indexes(size(words) - self.gram_words + 1), pack_hash_and_position
                ),
            )
            .withColumn("chosen", selected_grams)
            .withColumn("gram", explode_outer("chosen"))
            .withColumn("position", col("gram").bitwiseAND(_POSITION_MASK).cast("int"))
            .select(
                *texts.drop("words").columns,
                hash_gram(position).alias("fingerprint"),
                position,
                reverse(F.slice(words, position - lookback + 1, lookback)).alias(
                    "before"
                ),
                F.slice(words, position + 1, self.window_words).alias("onward"),
            )
            .filter(position.isNotNull())
        )

    def shared_spans(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return key, item_id, start and end of spans that match at least one full item window."""
        item_fingerprints = self.fingerprints(items).select(
            "item_id",
            "fingerprint",
            col("before").alias("item_before"),
            col("onward").alias("item_onward"),
        )
        extended_spans = self._join(self.fingerprints(texts), item_fingerprints).select(
            "key",
            "item_id",
            (col("position") - _common_prefix_length("before", "item_before")).alias(
                "start"
            ),
            (col("position") + _common_prefix_length("onward", "item_onward")).alias(
                "end"
            ),
        )
        return extended_spans.filter(col("end") - col("start") >= self.window_words)

    def short_item_spans(
        self, texts: DataFrame, items: DataFrame, lengths: Sequence[int]
    ) -> DataFrame:
        """Like ``shared_spans``, but match items of the given ``lengths`` in full, as one n-gram."""
        start, length = col("start"), col("length")
        grams = (
            texts.withColumn("start", explode_outer(indexes(size("words"))))
            .withColumn("length", explode(lit(list(lengths))))
            .filter(start + length <= size("words"))
            .select("key", start, F.slice("words", start + 1, length).alias("gram"))
            .withColumn("fingerprint", xxhash64("gram"))
        )
        item_fingerprints = items.filter(size("words").isin(*lengths)).withColumn(
            "fingerprint", xxhash64("words")
        )
        matched_df = self._join(grams, item_fingerprints).filter(
            col("gram") == col("words")
        )
        return matched_df.select(
            "key", "item_id", start, (start + size("gram")).alias("end")
        )

    def _join(
        self, doc_fingerprints: DataFrame, item_fingerprints: DataFrame
    ) -> DataFrame:
        item_fingerprints = materialise(
            item_fingerprints.distinct(), "benchmark-fingerprints"
        )
        fingerprint = col("fingerprint")
        candidates, _ = split_by_bloom_filter(
            doc_fingerprints,
            fingerprint,
            item_fingerprints.select(fingerprint),
            self.filter_bits,
        )
        return candidates.join(item_fingerprints, "fingerprint")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add n_words, hit_spans, n_hit, item_ids and contaminated to every document.

    ``benchmark`` has item_id and text. A window is ``window_words`` consecutive words of an item,
    or all words of a shorter one. ``hit_spans`` are the maximal runs of words covered by matching
    windows, as zero-based, end-exclusive offsets; ``item_ids`` are sorted and distinct.

    Null and empty texts have no words and match nothing. An item with a null id produces hits but
    is omitted from ``item_ids``. Every row, including duplicates and rows with a null id, gets the
    result for its own full text. Input columns with the same names as the added ones are
    overwritten. An empty benchmark leaves all documents clean.
    """
    key_col = unique_column_name(documents, "key")
    hit_col = unique_column_name(documents, "finding")
    hits = _find_hit_spans(documents, benchmark, winnowing).select(
        col("key").alias(key_col), struct("hit_spans", "item_ids").alias(hit_col)
    )
    spans = coalesce(col(hit_col)["hit_spans"], array())
    result_columns = {
        "hit_spans": spans,
        "n_hit": total(spans, lambda span: span["end"] - span["start"]).cast("long"),
        "item_ids": coalesce(col(hit_col)["item_ids"], array()),
        "contaminated": isnotnull(hit_col),
    }
    keyed_df = documents.withColumns(
        {key_col: document_key(), "n_words": count_normalized_words("text")}
    )
    return (
        keyed_df.join(hits, key_col, "left")
        .withColumns(result_columns)
        .drop(key_col, hit_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, with all columns unchanged."""
    key_col = unique_column_name(documents, "key")
    contaminated_keys = _find_hit_spans(documents, benchmark, winnowing).select(
        col("key").alias(key_col)
    )
    candidates, clean_df = split_by_bloom_filter(
        documents, document_key(), contaminated_keys, winnowing.filter_bits
    )
    return candidates.join(
        contaminated_keys, document_key() == col(key_col), "left_anti"
    ).union(clean_df)


def _find_hit_spans(
    documents: DataFrame, benchmark: DataFrame, winnowing: Winnowing
) -> DataFrame:
    words = tokenize_words("text").alias("words")
    texts = documents.select(document_key().alias("key"), words)
    items = benchmark.select("item_id", words)
    spans = winnowing.shared_spans(texts, items)

    lengths = items.select(size("words").alias("length")).distinct()
    short_lengths = lengths.filter(
        col("length").between(1, winnowing.window_words - 1)
    ).collect()
    if short_lengths:
        spans = spans.unionByName(
            winnowing.short_item_spans(
                texts, items, [row.length for row in short_lengths]
            )
        )
    spans_by_doc = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return materialise(
        _merge_spans(spans_by_doc).select("key", "hit_spans", "item_ids"),
        "contamination",
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _merge_spans(spans_by_doc: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted separately; a new run begins where a start exceeds the previous end.
    """
    starts = col("starts")
    ends = col("ends")
    first_indexes = col("firsts")

    def build_span(first_index: Column, run_index: Column) -> Column:
        last_index = coalesce(get(first_indexes, run_index + 1), size(ends)) - 1
        return struct(starts[first_index].alias("start"), ends[last_index].alias("end"))

    run_boundaries = F.filter(
        indexes(size(ends)), lambda i: (i == 0) | (starts[i] > get(ends, i - 1))
    )
    return (
        spans_by_doc.withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .withColumn("firsts", run_boundaries)
        .withColumn("hit_spans", transform(first_indexes, build_span))
    )
