"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix form a group. Group pairs are filtered by size and
position, and only the remaining candidates are expanded into set pairs and verified (Bouros, Ge and
Mamoulis, 2012). A shingle exclusive to one document sorts first and cannot match, so it is only
counted. Most documents have only exclusive shingles in their prefix and are pruned before the join.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.llm.components import connected_components, merge_roots, relabel
from ledgerloom.llm.frames import (
    document_key,
    split_by_bloom_filter,
    materialise,
    unique_column_name,
)
from ledgerloom.llm.shingles import (
    count_exclusive_shingles,
    summarize_shingle_set,
    hash_shingles,
)
from ledgerloom.plans.shaping import prepare_for_skew_join

_POSTINGS_PER_SLICE = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words, and the minimum Jaccard similarity for documents to match."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def min_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self._ratio
        return call_function(
            "div", size * numerator + (denominator - 1), lit(denominator)
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` shared shingles meet the threshold, in integer arithmetic."""
        numerator, denominator = self._ratio
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size + other_size) * numerator
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles and component_id per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Texts
    are split on ASCII whitespace and never truncated. Null and blank texts match nothing. Each
    row is compared on its own text, even if its id is duplicated or null; a component with only
    null ids has a null id. Other columns are ignored, and empty input produces empty output.
    """
    return _with_representatives(documents, similarity).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` component, with all its columns unchanged.

    The row with the smallest id is kept, with ties broken by row hashes. Texts without words are
    all kept, but rows with the same id and text count as one document.
    """
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "rank")
    duplicate_keys = (
        _with_representatives(documents, similarity)
        .groupBy(col("key").alias(key_col), "leader")
        .count()
        .filter((col(key_col) != col("leader")) | (col("count") > 1))
    )
    duplicate_keys = materialise(duplicate_keys, "copies")
    candidates, unique_docs = split_by_bloom_filter(
        documents, document_key(), duplicate_keys.select(key_col)
    )
    metadata_json = to_json(struct("*").dropFields("text"))
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(metadata_json))
    return (
        candidates.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            duplicate_keys.filter(col(key_col) != col("leader")).select(key_col),
            key_col,
            "left_anti",
        )
        .drop(key_col, rank_col)
        .union(unique_docs)
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has left_id, right_id and jaccard, with each set represented by its
    smallest document id. The second has doc_id and representative_id for each input row. A cluster
    of n near-duplicates yields O(n^2) pairs; ``near_duplicate_groups`` finds the clusters without
    enumerating the pairs, and handles edge cases the same way.
    """
    corpus = _Corpus.of(documents, similarity)
    sets = corpus.sets
    group_pairs = _candidate_group_pairs(
        _build_prefix_index(sets, ["group"], similarity), "group", similarity
    )
    self_pairs = sets.select("group", col("group").alias("other_group")).distinct()
    pairs = _expand_group_pairs(
        group_pairs.unionByName(self_pairs), sets, ["group"]
    ).filter(
        (col("group") != col("other_group")) | (col("set_id") < col("other_set_id"))
    )
    doc_ids = corpus.distinct.select("set_id", "first.key.doc_id")
    matches = _verify(pairs, sets, similarity)
    matches = matches.join(doc_ids, "set_id").join(
        _with_other_prefix(doc_ids), "other_set_id"
    )
    sorted_ids = array_sort(array("doc_id", "other_doc_id"))
    members = corpus.rows.join(corpus.distinct, "digest", "left").select(
        "key.doc_id", coalesce("first.key", "key")["doc_id"].alias("representative_id")
    )
    return (
        matches.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        members,
    )


@dataclass(frozen=True)
class _Corpus:
    """A corpus prepared for the similarity join.

    ``rows`` summarises every input row, ``distinct`` lists the deduplicated shingle sets that may
    have a match, and ``sets`` holds their ranked shingles.
    """

    rows: DataFrame
    distinct: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, similarity: SimilarityConfig) -> "_Corpus":
        shingle_words = similarity.shingle_words
        owner_id = coalesce(col("doc_id").cast("long"), lit(0))
        texts = documents.select(
            document_key().alias("key"), owner_id.alias("owner"), "text"
        )
        summaries = texts.withColumn(
            "summary", summarize_shingle_set("text", shingle_words)
        )
        rows = materialise(
            summaries.select("key", "owner", "summary.*"), "shingle-sets"
        )

        exclusive_counts = count_exclusive_shingles(
            texts, shingle_words, rows.agg(F.sum("size")).first()[0] or 0
        )
        # Exclusive shingles are counted per id, so rows that share an id cannot be pruned.
        size = col("size")
        owner_stats = rows.groupBy("owner").agg(
            count("*").alias("n_rows"), F.max(size).alias("size")
        )
        pruned_owners = owner_stats.join(exclusive_counts, "owner").filter(
            (col("n_rows") == 1)
            & (size - col("n_private") < similarity.min_overlap(size))
        )
        nulls_last_key = struct(isnull("key.doc_id").alias("nameless"), "key")
        distinct_sets = (
            rows.filter(size > 0)
            .join(
                prepare_for_skew_join(pruned_owners.select("owner")),
                "owner",
                "left_anti",
            )
            .groupBy("digest")
            .agg(F.min(nulls_last_key).alias("first"))
        )
        distinct_sets = materialise(
            distinct_sets.withColumn("set_id", monotonically_increasing_id()), "sets"
        )

        candidates, _ = split_by_bloom_filter(
            texts, col("key"), distinct_sets.select("first.key")
        )
        representatives = candidates.join(
            distinct_sets.select("set_id", "first.key"), "key"
        )
        shingle_sets = (
            representatives.select("set_id", "text")
            .distinct()
            .select("set_id", hash_shingles("text", shingle_words).alias("shingles"))
        )
        return cls(
            rows,
            distinct_sets,
            _rank_shingles(materialise(shingle_sets, "shingles"), similarity),
        )


def _rank_shingles(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's size, ``shared`` shingles (rarest first), prefix and group."""
    entries = shingle_sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = entries.groupBy("shingle").count().filter(col("count") > 1)
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    overlap_slack = (F.size("shared") - similarity.min_overlap(col("size"))).cast("int")
    ranked = (
        entries.join(prepare_for_skew_join(frequencies), "shingle")
        .groupBy("set_id", "size")
        .agg(
            sorted_shingles.alias("shared"),
            (F.sum("count") / col("size")).alias("typicality"),
        )
        .filter(overlap_slack >= 0)
        .withColumn("prefix", F.slice("shared", 1, overlap_slack + 1))
        .withColumn("group", xxhash64("size", "prefix"))
    )
    return materialise(ranked, "ranked-sets")


def _with_representatives(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's key, set size and component representative's key (``leader``)."""
    corpus = _Corpus.of(documents, similarity)
    labelled = _with_components(
        corpus.distinct, _find_component_roots(corpus.sets, similarity)
    )
    representatives = labelled.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    set_representatives = labelled.join(
        prepare_for_skew_join(representatives), "component"
    ).select("digest", "leader")
    return corpus.rows.join(set_representatives, "digest", "left").select(
        "key", "size", coalesce("leader", "key").alias("leader")
    )


def _find_component_roots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find the connected component roots of all matching sets.

    Sets are first compared with a few hub sets, which connects a near-duplicate cluster at a cost
    linear in its size. The remaining group pairs are then checked, skipping those already in the
    same component because they cannot change the result.
    """
    edge_cols = [col("set_id").alias("left"), col("other_set_id").alias("right")]
    hub_edges = _verify(_hub_pairs(sets, similarity), sets, similarity).select(
        *edge_cols
    )
    roots = connected_components(materialise(hub_edges, "hub-links"))

    group_cols = ["group", "component"]
    labelled = materialise(
        _with_components(sets.drop("shared"), roots), "labelled-sets"
    )
    group_pairs = _candidate_group_pairs(
        _build_prefix_index(labelled, group_cols, similarity), "component", similarity
    )
    component_edges = _verify(
        _expand_group_pairs(group_pairs, labelled, group_cols), sets, similarity
    ).select(col("component").alias("left"), col("other_component").alias("right"))
    component_edges = materialise(component_edges.distinct(), "bridges")
    return (
        roots
        if component_edges.isEmpty()
        else merge_roots(roots, connected_components(component_edges))
    )


def _with_components(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return relabel(sets.withColumn("component", col("set_id")), roots, "component")


def _build_prefix_index(
    sets: DataFrame, group_cols: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Group sets by ``group_cols`` and emit one posting per prefix shingle.

    ``left`` is the number of shared shingles remaining from that position onwards.
    """
    groups = sets.groupBy(*group_cols, "size", "prefix").agg(
        F.max(struct("typicality", "set_id")).alias("hub")
    )
    n_shared = F.size("prefix") + similarity.min_overlap(col("size")) - 1
    exploded = groups.select(
        *group_cols,
        "size",
        "hub",
        n_shared.alias("left"),
        posexplode("prefix").alias("at", "shingle"),
    )
    return exploded.withColumn("left", col("left") - col("at")).drop("at")


def _passes_candidate_filter(similarity: SimilarityConfig) -> Column:
    """Build the size and position filter: only shingles from the first match on can overlap."""
    return similarity.is_reached(
        least("left", "other_left"), col("size"), col("other_size")
    )


def _hub_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the hub (highest ``typicality``) of its group and each prefix shingle."""
    postings = _build_prefix_index(sets, ["group"], similarity)
    hubs = postings.groupBy("shingle").agg(
        F.max(struct("hub", "size", "left")).alias("best")
    )
    hubs = prepare_for_skew_join(
        _with_other_prefix(hubs.select("shingle", "best.*"), but=("shingle",))
    )
    hub_ids = array(
        "hub.set_id",
        when(_passes_candidate_filter(similarity), col("other_hub.set_id")),
    )
    group_hubs = postings.join(hubs, "shingle").select(
        "group", explode(hub_ids).alias("other_set_id")
    )
    pairs = prepare_for_skew_join(group_hubs.distinct()).join(
        sets.select("group", "set_id"), "group"
    )
    return pairs.filter(col("set_id") != col("other_set_id"))


def _candidate_group_pairs(
    postings: DataFrame, side: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return group pairs that share a prefix shingle, pass the filter and differ in ``side``.

    To limit skew, each shingle's most frequent ``side`` value is never joined with itself, and
    long posting lists are salted into slices.
    """
    group_cols = postings.drop("size", "hub", "left", "shingle").columns
    shared_shingles = (
        postings.groupBy("shingle", side)
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", side))[side].alias("largest"),
            count("*").alias("n_sides"),
            ceil(F.sum("count") / _POSTINGS_PER_SLICE).alias("n_slices"),
        )
        .filter(col("n_sides") > 1)
    )
    shared_shingles = materialise(shared_shingles, "contested-shingles")
    postings = materialise(
        postings.drop("hub").join(shared_shingles, "shingle"), "contested-postings"
    )
    probes = postings.filter(col(side) != col("largest")).withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )
    salted_index = postings.select(
        *group_cols, "size", "left", "shingle", pmod("group", "n_slices").alias("slice")
    )
    other_side = col(f"other_{side}")
    pairs = probes.join(
        _with_other_prefix(salted_index, but=("shingle", "slice")), ["shingle", "slice"]
    ).filter(
        ((other_side == col("largest")) | (col(side) < other_side))
        & _passes_candidate_filter(similarity)
    )
    return pairs.select(
        *group_cols, *(f"other_{name}" for name in group_cols)
    ).distinct()


def _expand_group_pairs(
    group_pairs: DataFrame, sets: DataFrame, group_cols: list[str]
) -> DataFrame:
    members = sets.select(*group_cols, "set_id")
    return group_pairs.join(members, group_cols).join(
        _with_other_prefix(members), [f"other_{name}" for name in group_cols]
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``set_id``, ``other_set_id``) pairs that meet the threshold and add ``jaccard``."""
    shingle_sets = sets.select("set_id", "size", "shared")
    overlap = col("overlap")
    sizes = (col("size"), col("other_size"))
    return (
        pairs.join(shingle_sets, "set_id")
        .join(_with_other_prefix(shingle_sets), "other_set_id")
        .withColumn("overlap", F.size(array_intersect("shared", "other_shared")))
        .filter(similarity.is_reached(overlap, *sizes))
        .select(*pairs.columns, (overlap / (sum(sizes) - overlap)).alias("jaccard"))
    )


def _with_other_prefix(df: DataFrame, but: tuple[str, ...] = ()) -> DataFrame:
    """Prefix all columns not in ``but`` with ``other_``, for the right side of a self-join."""
    return df.toDF(*(name if name in but else f"other_{name}" for name in df.columns))
