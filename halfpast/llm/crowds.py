"""Regroup candidates to minimize the number of shingles shuffled during match verification.

Every tree finds the same large clusters, and MinHash branching cannot split sets with so many
shingles in common. Overlapping groups are therefore merged, and those that remain oversized are
split on their rarest shingles (prefix filtering). Neither step can lose a match, and each is
applied only where it lowers the computed cost.

Each member row has a ``group``, a ``node``, the ``weight`` of its set, its current component
``label``, and a subgroup id, ``kin``. Members of the same subgroup need not be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from halfpast.frames import broadcast_if_small, union_all
from halfpast.llm.shingles import SimilarityConfig

# A group is oversized if more than this many of its blocks need pairwise comparison.
_SMALL_GROUP_BLOCKS = 2

# The largest subgroup's blocks shrink towards the combined size of the other subgroups, but not
# below this fraction of a full block.
_MIN_BLOCK_FRACTION = 1 / 8

# Sentinel subgroup id for components that provably cannot match each other. Never a valid node id.
_ISOLATED = -1


@dataclass(frozen=True)
class RegroupingConfig:
    """Similarity settings, block size, and the checkpoint function used to truncate lineage."""

    similarity: SimilarityConfig
    block_shingles: int
    store: Callable[[DataFrame], DataFrame]

    def arrange(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Regroup members, preserving every candidate pair that could merge two components."""
        unresolved = self.store(self.plans(members).select("group"))
        members = members.join(broadcast_if_small(unresolved), "group", "semi")
        unmerged = members.join(
            broadcast_if_small(self.store(_assign_group_families(members))), "group"
        )
        merged = self.store(unmerged.withColumn("group", col("family")).distinct())
        members = self._cheapest(unmerged, merged)

        oversized_groups = self.plans(members, "family").filter(
            col("n_other") > _SMALL_GROUP_BLOCKS
        )
        oversized_families = self.store(oversized_groups.select("family").distinct())
        if oversized_families.isEmpty():
            return members
        oversized_families = broadcast_if_small(oversized_families)
        members_to_split = merged.join(oversized_families, "family", "semi")
        prefixes = self.store(self._shared_prefixes(members_to_split, sets))
        layouts = (
            members.join(oversized_families, "family", "semi"),
            self.store(_collapse_isolated_components(members_to_split, prefixes)),
            self.store(self._by_shingle(prefixes)),
        )
        return union_all(
            [
                members.join(oversized_families, "family", "anti"),
                self._cheapest(*layouts),
            ]
        )

    def plans(self, members: DataFrame, *keys: str) -> DataFrame:
        """Compute block counts and verification cost for each group with multiple subgroups.

        ``n_main`` counts the blocks of the largest subgroup and ``n_other`` those of the rest.
        ``cost`` is the total block weight across all required block comparisons.
        """
        subgroups = members.groupBy(*keys, "group", "kin").agg(
            F.sum("weight").alias("weight")
        )
        largest = F.max(struct("weight", "kin"))
        groups = subgroups.groupBy(*keys, "group").agg(
            largest["kin"].alias("main_kin"),
            largest["weight"].cast("double").alias("main"),
            (F.sum("weight") - largest["weight"]).cast("double").alias("other"),
        )
        main = col("main")
        other = col("other")
        block_size = lit(self.block_shingles)
        n_main = ceil(
            main / least(greatest(other, block_size * _MIN_BLOCK_FRACTION), block_size)
        )
        n_other = ceil(other / block_size)
        cost = main * n_other + other * (n_other + n_main)
        plan_cols = {"n_main": n_main, "n_other": n_other, "cost": cost}
        return groups.filter(other > 0).withColumns(plan_cols).drop("main", "other")

    def _cheapest(self, *layouts: DataFrame) -> DataFrame:
        """Return each family's members in its lowest-cost layout. An empty layout has zero cost."""
        tagged = union_all(
            df.withColumn("layout", lit(n)) for n, df in enumerate(layouts)
        )
        layout_costs = [
            struct(F.sum(expr(f"if(layout = {n}, cost, 0)")), lit(n).alias("layout"))
            for n in range(len(layouts))
        ]
        by_family = self.plans(tagged, "family", "layout").groupBy("family")
        best_layouts = self.store(
            by_family.agg(least(*layout_costs)["layout"].alias("layout"))
        )
        selected = tagged.join(
            broadcast_if_small(best_layouts), ["family", "layout"], "semi"
        )
        return self.store(selected.drop("layout"))

    def _shared_prefixes(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each ``shingle`` that could be the rarest one a member shares with a match.

        With shingles sorted by ascending frequency, only unshared ones precede it, so it must lie
        in a prefix of both sets (Bayardo, Ma and Srikant, 2007). ``leads`` marks shingles within
        the shorter prefix required of the smaller set. Shingles unique to one component are
        treated as rarest and can be omitted.
        """
        member_cols = "family", "node", "label", "weight", "n_shingles"
        exploded = members.join(sets, "node").select(
            *member_cols, explode("shingles").alias("shingle")
        )
        shingle_stats = exploded.groupBy("family", "shingle").agg(
            count("*").alias("n_sets"),
            (F.min("label") != F.max("label")).alias("is_shared"),
        )
        shared = broadcast_if_small(self.store(shingle_stats.filter("is_shared")))
        sorted_shingles = sort_array(collect_list(struct("n_sets", "shingle")))[
            "shingle"
        ]
        by_member = exploded.join(shared, ["family", "shingle"]).groupBy(*member_cols)
        shingle_lists = by_member.agg(sorted_shingles.alias("all"))
        ranked = shingle_lists.withColumn("n_shared", F.size("all")).select(
            *member_cols, "n_shared", posexplode("all").alias("place", "shingle")
        )
        max_overlap = (col("n_shared") - col("place")).cast("long")
        size = col("n_shingles")
        prefixes = ranked.filter(self.similarity.links(max_overlap, size, max_overlap))
        is_leading = self.similarity.links(max_overlap, size, size).alias("leads")
        return prefixes.select(
            "family", "node", "label", "weight", "shingle", is_leading
        )

    def _by_shingle(self, prefixes: DataFrame) -> DataFrame:
        """Build one group per leading shingle, deduplicating groups by a hash of their members."""
        group_id = xxhash64("family", bit_xor(xxhash64("node"))).alias("group")
        groups = prefixes.groupBy("family", "shingle").agg(
            group_id, F.max("leads").alias("is_led")
        )
        leading_groups = broadcast_if_small(self.store(groups.filter("is_led")))
        member_cols = "family", "group", "node", "label", "weight"
        by_member = prefixes.join(leading_groups, ["family", "shingle"]).groupBy(
            *member_cols
        )
        members = self.store(by_member.agg(F.max("leads").alias("leads")))
        return _collapse_isolated_components(members.drop("leads"), members, "group")


def _assign_group_families(members: DataFrame) -> DataFrame:
    """Map each ``group`` to a ``family``, the minimum id of any group sharing a component."""
    group_labels = members.select("group", "label").distinct()
    min_groups = members.groupBy("label").agg(F.min("group").alias("family"))
    return (
        group_labels.join(min_groups, "label")
        .groupBy("group")
        .agg(F.min("family").alias("family"))
    )


def _collapse_isolated_components(
    members: DataFrame, prefixes: DataFrame, group_key: str = "family"
) -> DataFrame:
    """Assign all components without a leading shingle to one subgroup per ``group_key``.

    No two such components can match within that key, so they need not be compared.
    """
    leading_components = prefixes.filter("leads").select(group_key, "label").distinct()
    # AQE only splits a large component's skewed partition if the other side is reshuffled.
    subgroups = leading_components.withColumn("kin", col("label")).hint("rebalance")
    return (
        members.drop("kin")
        .join(subgroups, [group_key, "label"], "left")
        .fillna(_ISOLATED, "kin")
    )
