"""Near-duplicate detection by an exact Jaccard join on word shingles, with adaptive multi-match prefix filtering.

Two texts become a candidate pair when their prefixes (see :mod:`prefixes`) share at least the lower of their required
match counts. Candidates are then verified on their full shingle sets, and verified pairs are grouped into connected
components. The size, position and signature filters only discard pairs that can't reach the threshold.

A large cluster of near duplicates would generate a quadratic number of candidates. To avoid this, texts in a
high-frequency posting list are first compared with a few likely matches, which connects most of such a cluster. The
main join then skips exactly the pairs that are already connected. Pages built from one template also share long
posting lists, but have too much unique content to match. The smaller text of a similar pair matches within a shorter
prefix, so only that part is indexed and such pages are never compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from taktline.llm.components import connected_components, with_component_roots
from taktline.llm.documents import select_listed_documents, text_or_empty, text_sha256
from taktline.llm.jaccard import max_partner_size, meets_threshold
from taktline.llm.prefixes import SIGNATURE_WORDS, ShingleConfig, profile_texts
from taktline.llm.skew import get_shuffle_partitions
from taktline.plans.salted import join_salted
from taktline.plans.scratch import Scratch

CHUNK_BYTES = 6 * 2**20

# A shingle in more than _CROWD texts is high-frequency. Posting lists are salted into buckets of about _LANE_TEXTS.
_CROWD = 16
_LANE_TEXTS = 1024

# Maximum number of high-frequency posting lists searched for each text's likely matches.
_LISTS_TRIED = 8


def find_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``representative`` and ``text_sha256`` for every row.

    A text's shingle set holds its distinct n-grams of ``words`` words, split on ASCII whitespace with A-Z lowercased; a
    shorter text has one shingle of all its words. Two texts are linked when their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in a row's connected component, and the row with that id is the
    representative. Shingles are compared by a 64-bit hash, and texts are never truncated.

    A text that is null or has no words has an empty set and matches nothing. Rows with duplicate or null ids are
    matched by text alone; a component with only null ids has a null ``component_id``. Other columns are ignored.
    ``max_matches`` and ``chunk_bytes`` (the amount of text a task holds at once) affect only performance.
    """
    if words < 1 or max_matches < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words and max_matches must be positive, and the threshold above 0 and at most 1."
        )
    spark = docs.sparkSession
    shingle_config = ShingleConfig(
        words, Fraction(threshold).limit_denominator(10**6), max_matches
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with Scratch(spark) as scratch:
        members = texts.select(
            "doc_id",
            text_sha256().alias("text_sha256"),
            octet_length("text").alias("bytes"),
        )
        members, metrics = scratch.stage_measured(
            members, bytes=F.sum(col("bytes") + length("text_sha256"))
        )
        n_chunks = max(
            (metrics["bytes"] or 0) // chunk_bytes, get_shuffle_partitions(spark)
        )
        profiles = profile_texts(
            texts.withColumn("text", col("text").cast("binary")),
            shingle_config,
            n_chunks,
        )
        profiles, metrics = scratch.stage_measured(
            profiles, crowded=count_if(array_max("frequencies") > _CROWD)
        )

        candidate_profiles = profiles.filter(col("needed").isNotNull())
        roots = _link(
            candidate_profiles,
            metrics["crowded"] > _CROWD,
            shingle_config.threshold,
            scratch,
        )
        labelled = scratch.stage(
            with_component_roots(profiles, roots).select(
                "text_sha256", "first_id", "size", "root"
            )
        )
        return Scratch(spark).stage(
            _assign_component_ids(members.drop("bytes"), labelled)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one full row per :func:`find_near_duplicates` component, even if its representative row is duplicated."""
    return select_listed_documents(
        docs, find_near_duplicates(docs, **options).filter("representative")
    )


def _assign_component_ids(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each row the smallest id among the texts that share its ``root``."""
    representative = F.min(
        struct(col("first_id").isNull().alias("nameless"), "first_id", "text_sha256")
    )
    with_representative = join_salted(
        texts, texts.groupBy("root").agg(representative.alias("first")), "root"
    )
    is_empty = col("size") == 0
    is_representative = expr(
        "doc_id <=> first.first_id AND text_sha256 = first.text_sha256"
    )
    return join_salted(members, with_representative, "text_sha256").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_empty, col("doc_id"))
        .otherwise(col("first.first_id"))
        .alias("component_id"),
        (is_empty | is_representative).alias("representative"),
        "text_sha256",
    )


def _link(
    suspects: DataFrame, crowded: bool, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Link similar texts and return the component ``root`` of each linked ``node``."""
    roots = suspects.select("node", col("node").alias("root")).limit(0)
    if crowded:
        likely_pairs = scratch.stage(_likely_pairs(suspects, threshold))
        roots = connected_components(
            _verified(likely_pairs, suspects, threshold), scratch
        )
    candidates = scratch.stage(
        _generate_candidate_pairs(with_component_roots(suspects, roots), threshold)
    )
    known_edges = roots.select(col("node").alias("a"), col("root").alias("b"))
    return connected_components(
        _verified(candidates, suspects, threshold).unionByName(known_edges), scratch
    )


def _build_postings(
    suspects: DataFrame, prefix_items: Column, *extra_cols: str
) -> DataFrame:
    """Return one posting per prefix item of each text, with a salt (``lane``) scaled to the shingle's frequency."""
    entries = suspects.select(
        "node",
        "size",
        "unique",
        "needed",
        "signature",
        *extra_cols,
        inline(prefix_items),
    )
    n_buckets = ceil(col("frequency") / _LANE_TEXTS)
    return entries.select(
        "shingle",
        pmod(xxhash64("node", "shingle"), n_buckets).alias("lane"),
        struct("node", "size", "unique", "needed", "position", "signature").alias(
            "entry"
        ),
        *extra_cols,
    )


def _prefix_items() -> Column:
    def build_item(pair: Column, index: Column) -> Column:
        position = (col("unique") + index).alias("position")
        return struct(
            pair["prefix"].alias("shingle"),
            pair["frequencies"].alias("frequency"),
            position,
        )

    return transform(arrays_zip("prefix", "frequencies"), build_item)


def _likely_pairs(suspects: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each text with a few likely matches from its first high-frequency posting lists.

    These are the most typical texts (lowest shingle position), overall and of its size, and its predecessor by size.
    """
    frequent_items = F.slice(
        F.filter(_prefix_items(), lambda item: item["frequency"] > _CROWD),
        1,
        _LISTS_TRIED,
    )
    bucket_window = Window.partitionBy("shingle", "lane")
    position_order = ["entry.position", xxhash64("entry.node", "shingle")]
    partners = array(
        first("entry").over(
            bucket_window.orderBy("entry.position", "entry.size", "entry.node")
        ),
        first("entry").over(
            Window.partitionBy("shingle", "lane", "entry.size").orderBy(*position_order)
        ),
        lag("entry").over(bucket_window.orderBy("entry.size", *position_order)),
    )
    paired = _build_postings(suspects, frequent_items).select(
        col("entry").alias("b"), partners.alias("partners")
    )
    candidates = F.filter(
        "partners", lambda a: _passes_overlap_bounds(a, col("b"), threshold)
    )
    return (
        paired.select(explode(candidates["node"]).alias("a"), col("b.node").alias("b"))
        .filter("a != b")
        .distinct()
    )


def meetings(suspects: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each posting list into the entries ``a`` and ``b`` to compare, with their ``root`` and ``b_root``.

    Only texts outside a list's largest component probe it, so an already connected cluster generates no pairs. An entry
    is ``indexed`` if its position still allows a match of its own size; at least one entry of a pair must be indexed. A
    salt bucket is skipped if all its texts are too large for the probing entry, or the entry is too large for them.
    """
    entry = col("entry")
    max_overlap = entry["size"] - greatest(
        entry["unique"], entry["position"] - entry["needed"] + 1
    )
    max_size = max_partner_size(max_overlap, entry["size"], threshold)
    postings = _build_postings(suspects, _prefix_items(), "root")
    postings = postings.withColumns(
        {"reach": max_size, "indexed": entry["size"] <= max_size}
    )

    root_counts = postings.groupBy("shingle", "root").count().groupBy("shingle")
    list_stats = root_counts.agg(
        F.max(struct("count", "root"))["root"].alias("main"),
        count("*").alias("components"),
    )
    bucket_keys = ["shingle", "indexed", "lane"]
    buckets = postings.groupBy(*bucket_keys).agg(
        F.min("entry.size").alias("smallest"), F.max("reach").alias("farthest")
    )
    active_buckets = (
        list_stats.filter("components > 1")
        .select("shingle", "main")
        .join(buckets.select(*bucket_keys), "shingle")
    )

    active_postings = postings.join(active_buckets, bucket_keys)
    probe_flag = explode(array_distinct(array(lit(True), ~col("indexed")))).alias(
        "indexed"
    )
    probe_entries = active_postings.filter("root != main").select(
        "shingle", probe_flag, "reach", entry.alias("b"), "root"
    )
    probes = probe_entries.join(buckets, ["shingle", "indexed"]).filter(
        "smallest <= reach AND b.size <= farthest"
    )
    return active_postings.withColumnRenamed("entry", "a").join(
        probes.select(*bucket_keys, "b", col("root").alias("b_root")), bucket_keys
    )


def _generate_candidate_pairs(suspects: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs from different components whose prefixes share the required number of shingles."""
    entry_pairs = meetings(suspects, threshold)
    is_canonical_order = (col("root") == col("main")) | (col("root") < col("b_root"))
    matches = entry_pairs.filter(
        is_canonical_order & _passes_overlap_bounds(col("a"), col("b"), threshold)
    )
    pairs = matches.groupBy(
        least("a.node", "b.node").alias("a"),
        greatest("a.node", "b.node").alias("b"),
        least("a.needed", "b.needed").alias("needed"),
    )
    return pairs.count().filter("count >= needed").select("a", "b")


def _passes_overlap_bounds(a: Column, b: Column, threshold: Fraction) -> Column:
    """Check by overlap upper bounds whether two postings can be among the first matches of a similar pair."""
    earlier_matches = least(a["needed"], b["needed"]) - 1
    position_bound = least(
        *(
            x["size"] - greatest(x["unique"], x["position"] - earlier_matches)
            for x in (a, b)
        )
    )
    # Each differing signature bit implies a shingle that occurs in only one of the texts.
    hamming_distance = sum(
        bit_count(a["signature"][n].bitwiseXOR(b["signature"][n]))
        for n in range(SIGNATURE_WORDS)
    )
    size_sum = a["size"] + b["size"]
    return meets_threshold(position_bound, size_sum, threshold) & meets_threshold(
        shiftright(size_sum - hamming_distance, 1), size_sum, threshold
    )


def _verified(pairs: DataFrame, suspects: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the node pairs ``a`` and ``b`` whose full shingle sets meet the Jaccard threshold."""
    joined = pairs
    for side in ("a", "b"):
        shingle_sets = suspects.select(
            col("node").alias(side), struct("size", "shared").alias(f"{side}_set")
        )
        joined = join_salted(joined, shingle_sets, side, counted=pairs)
    overlap = size(array_intersect("a_set.shared", "b_set.shared")).cast("long")
    return joined.filter(
        meets_threshold(overlap, col("a_set.size") + col("b_set.size"), threshold)
    ).select("a", "b")
