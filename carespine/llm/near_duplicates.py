"""Group near-duplicate documents using LSH banding over SetSketch registers.

1. Sketch every text in one scan. Exact duplicates collapse into one node.
2. Bucket nodes that match in a band of registers. Only texts that share a bucket are read again.
3. Compare each bucket member with the bucket's first node, its pivot. This takes linear time and
   connects nearly all of a large near-duplicate cluster.
4. If buckets are still skewed, also compare the members of each large bucket with its most central
   node. This connects variants that are similar to their original but not to each other.
5. Then count the shingles that each text shares with no other group. This is also linear, and prunes
   most pages generated from one template and most outliers around a near-duplicate cluster.
6. Split buckets that still span several groups into tiles of bounded size, and compare the pairs in
   each tile that are not yet connected. No link is lost, however large the bucket, and the pairs
   are never materialized as rows.

Each comparison uses a likelihood estimate from both sketches, then an exact count on the full
shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.llm.frames import pack_rows, unpack_rows
from carespine.llm.shingles import SimilarityConfig
from carespine.llm.texts import text_digest, make_text_udf
from carespine.operators.components import connected_components
from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.joins import lookup_join, salted_join
from carespine.runtime.scratch import materialize, release

# Each block (one side of a tile) holds about BLOCK_SHINGLES shingles. A text counts as at least
# MIN_SHINGLES, which also bounds the number of texts per block.
BLOCK_SHINGLES = 400_000
MIN_SHINGLES = 1_000

# If any text would be replicated to more tiles than this, the buckets are pruned first. Pruning
# loses no links and costs about as much as a few tiles per text.
BUSY_TILES = 16

# Members with the same `camp` value need not be compared with each other. It is normally the group
# id; this sentinel marks texts with too many unique shingles to match one another.
_DISTINCTIVE = -1


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to its connected component of near-duplicates.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and kept (whether doc_id
    equals component_id). A text that is null or has no words matches nothing. Duplicate rows are
    preserved; rows that only share an id are separate documents. A null id is never the
    component_id of a group that has a non-null id. Other columns are ignored.
    """
    sketches, nodes = _group_texts(docs, likeness)
    labels = nodes.select("digest", F.col("keeper.doc_id").alias("first_id"))
    rows = sketches.select("serial", "doc_id", "digest", "sketch.n_shingles")
    component_id = F.coalesce("first_id", "doc_id")
    return lookup_join(rows, labels, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group, with all its columns.

    Identical rows are deduplicated too. Texts that are null or have no words belong to no group,
    so they are all retained.
    """
    _, nodes = _group_texts(docs, likeness)
    rows = pack_rows(docs, doc_id=F.col("doc_id"), digest=text_digest("text"))
    ungrouped = lookup_join(rows, nodes.select("digest"), ["digest"], "left_anti")
    representatives = nodes.filter(F.col("digest") == F.col("keeper.digest")).select(
        "digest"
    )
    representative_rows = lookup_join(rows, representatives, ["digest"], "left_semi")
    representative_rows = representative_rows.withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = deduplicate_by_key(
        representative_rows, ["digest"], [F.asc_nulls_last("doc_id"), F.asc("tie")]
    )
    return unpack_rows(ungrouped.select("row").union(deduplicated.select("row")))


def _group_texts(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return row sketches and the representative (`keeper`) per distinct text in multi-row groups."""
    texts = docs.select("doc_id", "text", text_digest("text").alias("digest"))
    sketch_udf = make_text_udf(likeness.sketch, "n_shingles long, registers binary")
    sketches = texts.select("doc_id", "digest", sketch_udf("text").alias("sketch"))
    sketches = materialize(
        sketches.withColumn("serial", F.monotonically_increasing_id()), "sketch"
    )
    nodes = sketches.filter("sketch.n_shingles > 0").groupBy("digest")
    nodes = nodes.agg(
        F.min("serial").alias("node"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    nodes = materialize(nodes, "nodes")

    members = _bucket_members(nodes, likeness)
    candidates = _with_texts(nodes, members, texts)
    groups = connected_components(_pivot_links(members, candidates, likeness))
    members = _with_block_layouts(_with_groups(members, groups, candidates))
    if _has_skewed_buckets(members):
        repivoted = _repivot_on_centres(members)
        if not repivoted.isEmpty():
            groups = _merge_groups(
                groups, _pivot_links(repivoted, candidates, likeness)
            )
            members = materialize(
                _with_groups(members, groups, candidates), "regrouped"
            )
        members = _with_block_layouts(
            _prune_bucket_members(members, candidates, likeness)
        )
    groups = _merge_groups(groups, _tile_links(members, candidates, likeness))
    return sketches, _select_representatives(nodes, groups)


def _bucket_members(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each LSH bucket's nodes except the first, which is attached as their `pivot`."""
    n_bands, rows_per_band = likeness.banding
    band = F.col("band")
    banded = nodes.select(
        "node", "sketch", F.explode(F.lit(list(range(n_bands)))).alias("band")
    )
    band_registers = F.substring(
        "sketch.registers", band * rows_per_band + 1, F.lit(rows_per_band)
    )
    banded = banded.select(
        "node", "band", F.xxhash64(band, band_registers).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1").drop("size"), "buckets")
    return materialize(
        lookup_join(banded, buckets, ["bucket"]).filter("node <> pivot"), "members"
    )


def _with_texts(nodes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the sketch and text of each node that shares a bucket."""
    candidate_ids = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_nodes = materialize(
        nodes.join(candidate_ids, "node").select("digest", "node", "sketch"), "wanted"
    )
    candidate_texts = lookup_join(
        texts, candidate_nodes.select("digest"), ["digest"], "left_semi"
    )
    candidate_texts = candidate_texts.select("digest", "text").dropDuplicates(
        ["digest"]
    )
    return materialize(
        candidate_texts.join(candidate_nodes, "digest").drop("digest"), "candidates"
    )


def _pivot_links(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pivots = candidates.select(
        F.col("node").alias("pivot"),
        F.col("text").alias("pivot_text"),
        F.col("sketch").alias("pivot_sketch"),
    )
    pairs = materialize(members.select("node", "pivot").distinct(), "pairs")
    pairs = salted_join(pairs, pivots, ["pivot"]).join(candidates, "node")
    is_similar_udf = make_text_udf(likeness.are_alike, "boolean")
    links = pairs.filter(is_similar_udf("text", "pivot_text", "sketch", "pivot_sketch"))
    return materialize(links.select("node", "pivot"), "links")


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    return groups if links.isEmpty() else connected_components(groups.union(links))


def _with_groups(
    members: DataFrame, groups: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add each member's shingle count and current group, and set `camp` to that group."""
    node_attributes = candidates.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"), "sketch.n_shingles"
    )
    node_attributes = materialize(node_attributes, "facts")
    members = lookup_join(
        members.drop("group", "n_shingles"), node_attributes, ["node"]
    )
    return members.withColumn("camp", F.col("group"))


def _has_skewed_buckets(members: DataFrame) -> bool:
    tile_counts = members.groupBy("node").agg(F.sum("open_blocks").alias("tiles"))
    return not tile_counts.filter(F.col("tiles") > BUSY_TILES).isEmpty()


def _repivot_on_centres(members: DataFrame) -> DataFrame:
    """Return large-bucket members outside their centre's group, with the centre as new `pivot`.

    A bucket's centre is the member with the most bucket collisions across all bands.
    """
    collision_counts = members.groupBy("node").agg(F.sum("size").alias("meetings"))
    large_buckets = members.filter("open_blocks > 1 OR settled_blocks > 1")
    scored = lookup_join(
        large_buckets, materialize(collision_counts, "reach"), ["node"]
    )
    centre = F.max(F.struct("meetings", "node", "group"))
    centres = scored.groupBy("bucket").agg(centre.alias("centre"))
    large_buckets = lookup_join(
        large_buckets, materialize(centres, "centres"), ["bucket"]
    )
    unconnected = large_buckets.filter(F.col("group") != F.col("centre.group"))
    return materialize(
        unconnected.select("node", F.col("centre.node").alias("pivot")), "outsiders"
    )


def _tile_links(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find links between groups that still share a bucket."""
    tile_assignments = _seats(members)
    tiles = tile_assignments.join(candidates, "node").groupBy(
        "bucket", "band", "block", "other_block"
    )
    links = tiles.applyInArrow(
        lambda tile: likeness.link_tile(tile), "one long, other long"
    )
    return materialize(links, "links")


def _with_block_layouts(members: DataFrame) -> DataFrame:
    """Return the members of buckets with several `camp` values, with their bucket's block layout.

    `size` is the bucket's member count and `shortest` its minimum shingle count. The result is
    materialized because a near-duplicate cluster has rows in most bands and several steps read them.
    """
    members = members.select("bucket", "band", "node", "group", "camp", "n_shingles")
    weights = members.groupBy("bucket", "camp").agg(
        F.sum(F.greatest("n_shingles", F.lit(MIN_SHINGLES))).alias("weight"),
        F.count("*").alias("size"),
        F.min("n_shingles").alias("shortest"),
    )
    max_weight = F.max("weight")
    total_weight = F.sum("weight")
    layouts = weights.groupBy("bucket").agg(
        F.max_by("camp", "weight").alias("largest_camp"),
        F.ceil((total_weight - max_weight) / BLOCK_SHINGLES).alias("open_blocks"),
        F.ceil(max_weight / BLOCK_SHINGLES).alias("settled_blocks"),
        F.sum("size").alias("size"),
        F.min("shortest").alias("shortest"),
    )
    layouts = materialize(layouts.filter("open_blocks > 0"), "layouts")
    return materialize(lookup_join(members, layouts, ["bucket"]), "laid-out")


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot link to another group, and give distinctive texts the same `camp`.

    A shingle unique to one group lowers the similarity to every other group, and the threshold
    limits how many such shingles a linked pair can have per common shingle. A text that exceeds
    this budget alone cannot link here. Two texts that each use over half cannot link to each other.

    A text is also dropped from a bucket if it has too few common shingles to match even the
    `shortest` member. Without such outliers, a near-duplicate cluster is the only `camp` in its
    bucket and needs no tiles.
    """
    shingles_udf = make_text_udf(likeness.shingle_lists, "array<long>")
    texts = candidates.join(members.select("node", "group").distinct(), "node")
    shingle_sets = texts.select(
        "node", "group", "sketch.n_shingles", shingles_udf("text").alias("set")
    )
    shingle_sets = materialize(shingle_sets, "shingles")
    node_shingles = shingle_sets.select(
        "node", "group", "n_shingles", F.explode("set").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_common")
    )
    common_shingles = materialize(
        shingle_flags.filter("is_common").select("shingle"), "common"
    )

    common_counts = (
        lookup_join(node_shingles, common_shingles, ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
    )
    mismatch_cost = likeness.percent * (F.col("n_shingles") - F.col("count"))
    mismatch_budget = (100 - likeness.percent) * F.col("count")
    eligible_nodes = common_counts.filter(mismatch_cost <= mismatch_budget).select(
        "node",
        F.col("count").alias("n_common"),
        (2 * mismatch_cost > mismatch_budget).alias("apart"),
    )
    eligible_nodes = materialize(eligible_nodes, "hopeful")
    release(shingle_sets, common_shingles)
    exclusion_key = F.when(F.col("apart"), _DISTINCTIVE).otherwise(F.col("group"))
    min_union_size = F.col("n_shingles") + F.col("shortest") - F.col("n_common")
    can_meet_threshold = 100 * F.col("n_common") >= likeness.percent * min_union_size
    return (
        lookup_join(members, eligible_nodes, ["node"])
        .filter(can_meet_threshold)
        .withColumn("camp", exclusion_key)
    )


def _seats(members: DataFrame) -> DataFrame:
    """Assign each member to a block and replicate it to every tile that includes that block.

    The bucket's largest `camp` is hashed into the settled blocks, and the rest into the open blocks.
    A tile pairs an open block with itself or any later block. Settled blocks need not be compared
    with each other.
    """
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    own_block = F.col("own")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_blocks)

    in_largest = F.col("camp") == F.col("largest_camp")
    block = F.when(in_largest, n_open + hash_to_block(n_settled)).otherwise(
        hash_to_block(n_open)
    )
    last_paired_block = F.when(in_largest, n_open).otherwise(n_open + n_settled) - 1
    paired = members.withColumn("own", block)
    paired = paired.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_paired_block))
    )
    return paired.select(
        "bucket",
        "band",
        F.least(own_block, "partner").alias("block"),
        F.greatest(own_block, "partner").alias("other_block"),
        (own_block <= F.col("partner")).alias("leading"),
        "node",
        "group",
    )


def _select_representatives(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = nodes.join(groups, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    grouped = grouped.select(
        "digest", "doc_id", F.coalesce("component", "node").alias("group")
    )
    grouped = materialize(grouped, "grouped")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    representatives = grouped.groupBy("group").agg(F.min(sort_key).alias("keeper"))
    return materialize(
        salted_join(grouped, representatives, ["group"]).select("digest", "keeper"),
        "kept",
    )
