"""Near-duplicate detection using circulant MinHash LSH and exact Jaccard similarity.

Documents with the same band key form a bucket. Comparing all pairs in a bucket is infeasible for large duplicate
groups, and unnecessary: only edges between different connected components change the result. Candidates are therefore
pruned in stages, without losing any connection found by LSH.

1. Collapse documents with identical shingle sets into a single node.
2. Compare each node with at most two hubs from its buckets, which connects most of each group.
3. Skip buckets that now contain a single component. In the rest, compare only cross-component pairs.
4. First split oversized multi-component buckets (e.g. from a shared passage) by prefix filtering on rare shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.components import connected_components
from quayside.functions.frames import aggregate, with_sql_columns, join_skewed
from quayside.llm.minhash import LSHConfig, compute_shingle_sets, compute_sketches
from quayside.llm.plans import materialize
from quayside.llm.rare_shingles import (
    symmetric_difference_lower_bound,
    prefix_filter_buckets,
)

# Buckets with more members than this are considered oversized, and are paired in blocks of this size.
_BLOCK_SIZE = 32


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    lsh_config: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept` per row.

    Two documents are linked if the Jaccard similarity of their `minhash.shingle_sets` is at least `percent`. `kept` is
    true for the minimum id in each component. Below 80 percent, use an `lsh_config` with more bands or fewer rows.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are kept with a null
    component. Rows with a duplicate id each get a result; if their texts differ, the id can merge their components.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("expected a word per shingle at least, and 1 to 100 percent")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = materialize(compute_sketches(texts, shingle_words, lsh_config))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = aggregate(
        eligible,
        ["set_digest"],
        node="min(doc_id)",
        size="min(n_shingles)",
        bands="first(bands)",
    )

    members = materialize(
        _drop_singleton_buckets(
            nodes.selectExpr("node", "size", "explode(bands) AS bucket")
        )
    )
    candidate_texts = texts.join(
        members.selectExpr("node AS doc_id").distinct(), "doc_id", "left_semi"
    )
    # Use a sort-merge join: near-duplicate sets compress so well that their stored size understates broadcast cost.
    sets = materialize(
        compute_shingle_sets(candidate_texts, shingle_words).withColumnRenamed(
            "doc_id", "node"
        )
    ).hint("merge")

    components = connected_components(
        _confirm(_pairs_with_hubs(members), sets, percent)
    )
    remaining_edges = materialize(
        _confirm(
            _cross_component_pairs(members, components, sets, percent), sets, percent
        )
    )
    if not remaining_edges.isEmpty():
        components = connected_components(components.union(remaining_edges))

    doc_nodes = join_skewed(
        sketches, nodes.select("set_digest", "node"), ["set_digest"], "left"
    )
    grouped = _with_component(
        with_sql_columns(
            doc_nodes, node="if(doc_id IS NULL, NULL, coalesce(node, doc_id))"
        ),
        components,
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Drop ids that have any row not `kept` by `near_duplicate_groups`, then deduplicate on id and text."""
    duplicate_ids = (
        near_duplicate_groups(documents, shingle_words, percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "content").orderBy("content")
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose `bucket` has more than one member, adding the bucket size as `crowd`."""
    return join_skewed(
        members,
        aggregate(members, ["bucket"], crowd="count(*)").filter("crowd > 1"),
        ["bucket"],
    )


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each node with the highest-weight hub and the most frequent hub across its buckets.

    A node's weight is the total size of its buckets, and a bucket's hub is its highest-weight member. Among
    near-duplicates, this is the text most similar to the others.
    """
    weighted = members.withColumn(
        "weight", F.sum("crowd").over(Window.partitionBy("node"))
    )
    hubs = aggregate(weighted, ["bucket"], hub="max(struct(weight, node))")
    non_hub_members = join_skewed(members, hubs, ["bucket"]).filter("node != hub.node")
    node_hub_pairs = non_hub_members.select("node", "hub").repartition("node")
    pair_counts = aggregate(node_hub_pairs, ["node", "hub"], times="count(*)")
    top_hubs = aggregate(
        pair_counts,
        ["node"],
        partners="array(max(hub).node, max(struct(times, hub)).hub.node)",
    )
    return top_hubs.selectExpr("node", "explode(array_distinct(partners)) AS partner")


def _cross_component_pairs(
    members: DataFrame, components: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all cross-component pairs that share a bucket and could meet the similarity threshold."""
    # `reach` is the maximum set size a node can match, assuming this is the first bucket the pair shares.
    bounded = members.selectExpr(
        "bucket", "node", "size", f"100 * size div {percent} AS reach"
    )
    unresolved = with_sql_columns(
        _multi_component_buckets(_with_component(bounded, components)),
        bitmap="CAST(NULL AS array<long>)",
    )
    oversized = unresolved.filter(f"crowd > {_BLOCK_SIZE}")
    if not oversized.isEmpty():
        member_sets = materialize(
            sets.join(oversized.select("node", "component").distinct(), "node")
        )
        prefix_members = _multi_component_buckets(
            prefix_filter_buckets(member_sets, percent)
        )
        unresolved = unresolved.filter(f"crowd <= {_BLOCK_SIZE}").unionByName(
            prefix_members
        )

    # Every cross-component pair has a node outside the bucket's largest component. Use only those nodes as the probe
    # side of the join, and match them only against compatible set sizes.
    sizes = aggregate(
        unresolved,
        ["bucket", "size"],
        blocks=f"ceil(count(*) / {_BLOCK_SIZE})",
        furthest="max(reach)",
    )
    minority_members = unresolved.filter("component != largest")
    probe_nodes = minority_members.selectExpr(
        "bucket", "struct(node, component, size, reach, bitmap) AS seeker"
    )
    probes = join_skewed(probe_nodes, sizes, ["bucket"]).filter(
        "size <= seeker.reach AND seeker.size <= furthest"
    )
    probes = probes.selectExpr(
        "seeker", "bucket", "size", "explode(sequence(0L, blocks - 1)) AS block"
    )
    candidates = with_sql_columns(
        join_skewed(unresolved, sizes, ["bucket", "size"]),
        block="pmod(xxhash64(node), blocks)",
    )
    min_difference = symmetric_difference_lower_bound("seeker.bitmap", "bitmap")
    return (
        join_skewed(probes, candidates, ["bucket", "size", "block"])
        .filter(
            "seeker.size <= reach AND (component = largest OR component < seeker.component)"
        )
        .filter(
            f"{100 + percent} * {min_difference} <= {100 - percent} * (seeker.size + size)"
        )
        .selectExpr("seeker.node", "node AS partner")
        .distinct()
    )


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's size (`crowd`) and `largest` component.

    The smaller node of any similar pair satisfies `reach >= size`, so buckets without such a node are dropped.
    """
    members = materialize(members)
    component_stats = aggregate(
        members,
        ["bucket", "component"],
        nodes="count(*)",
        can_link="bool_or(reach >= size)",
    )
    buckets = aggregate(
        component_stats,
        ["bucket"],
        crowd="sum(nodes)",
        largest="max(struct(nodes, component)).component",
        is_open="count(*) > 1 AND bool_or(can_link)",
    )
    return materialize(
        join_skewed(members, buckets.filter("is_open").drop("is_open"), ["bucket"])
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity is at least `percent`."""
    partner_sets = sets.selectExpr("node AS partner", "shingles AS others")
    joined = join_skewed(join_skewed(pairs, sets, ["node"]), partner_sets, ["partner"])
    overlap = "bigint(size(array_intersect(shingles, others)))"
    total_size = "bigint(size(shingles)) + size(others)"
    return joined.filter(
        f"{100 + percent} * {overlap} >= {percent} * ({total_size})"
    ).select("node", "partner")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return with_sql_columns(
        join_skewed(rows, components, ["node"], "left"),
        component="coalesce(component, node)",
    )
