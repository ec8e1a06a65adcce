"""Exact deduplication by comparing manifests of content-defined chunks.

Each text is split at content-defined boundaries. The chunks are shuffled once to detect hash
collisions. After that, a text is represented by its manifest (the ``recipe`` column), the ordered
list of its chunk identifiers. Two texts are equal if and only if their manifests are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import indexes, materialise
from ledgerloom.llm.words import matches, null_to_empty
from ledgerloom.plans.shaping import prepare_for_skew_join

# A chunk may begin at a full stop or a line feed, or after 512 characters without either.
_PIECE_PATTERN = r"(?s).[^.\n]{0,511}+"


def exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 2048, hash_bits: int = 64
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and n_chunks for each input row.

    Texts are compared in full without normalisation, and null is treated as empty. In each
    duplicate group the row with the largest id is kept; null ids sort lowest. Identical rows all
    count towards ``group_size``, and only one row per group is marked ``kept``. Other columns are
    ignored, and empty input returns no rows. Neither ``chunk_bytes`` (the mean chunk size) nor
    ``hash_bits`` affects which texts are duplicates.
    """
    manifests = materialise(
        build_chunk_manifests(documents, chunk_bytes, hash_bits), "recipes"
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    exploded_df = manifests.join(prepare_for_skew_join(groups), "recipe").withColumn(
        "copy", explode(indexes(col("copies")))
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)
    return exploded_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        size("recipe").alias("n_chunks"),
    )


def build_chunk_manifests(
    documents: DataFrame, chunk_bytes: int = 2048, hash_bits: int = 64
) -> DataFrame:
    """Return doc_id, text_sha256, recipe and the ``copies`` count for each distinct id and text.

    A chunk is identified by its hash alone, unless that hash collides with a different chunk in
    the corpus, in which case the identifier also includes the chunk's content.
    """
    texts = documents.select(
        "doc_id", sha2(null_to_empty("text"), 256).alias("text_sha256"), "text"
    )
    chunks = content_defined_chunks(texts, chunk_bytes).withColumn(
        "hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    )
    chunks_per_hash = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    collisions = materialise(
        chunks_per_hash.filter(col("count") > 1), "ambiguous-chunks"
    )
    manifest_entry = struct(
        "chunk_no", "hash", when(col("count").isNotNull(), col("chunk")).alias("chunk")
    )
    return (
        chunks.join(collisions, "hash", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            sort_array(collect_set(manifest_entry)).alias("recipe"),
            count_if(col("chunk_no") == 0).alias("copies"),
        )
    )


def content_defined_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into rows of chunk_no and chunk. An empty text yields one empty chunk.

    Whether a piece starts a chunk depends only on that piece, so a local edit leaves the chunks
    elsewhere in the text unchanged.
    """
    other_columns = texts.drop("text").columns
    pieces, starts = col("pieces"), col("starts")

    def is_chunk_start(index: Column) -> Column:
        piece = get(pieces, index)
        return (index == 0) | (pmod(xxhash64(piece), chunk_bytes) < octet_length(piece))

    end = coalesce(get(starts, col("chunk_no") + 1), size(pieces))
    chunk = concat_ws("", F.slice(pieces, col("start") + 1, end - col("start")))
    return (
        texts.select(*other_columns, matches("text", _PIECE_PATTERN).alias("pieces"))
        .withColumn(
            "starts", F.filter(indexes(greatest(size(pieces), lit(1))), is_chunk_start)
        )
        .select("*", posexplode_outer(starts).alias("chunk_no", "start"))
        .select(*other_columns, "chunk_no", chunk.alias("chunk"))
    )
