"""Complete-linkage clustering of names over a sparse graph of close pairs.

Pairs absent from the graph are farther apart than the cut, so a cluster never
spans two connected components of the graph of close pairs. The clustering
therefore runs per component:

1. Components are found by label propagation with hooking and pointer
   jumping: each round every edge offers the smaller of its two end labels to
   its own end and to the node named by the larger label (which relabels a
   whole tree at once), and every name then takes the label of its label.
   Labels only decrease and always name a member of the component, and the
   smallest name never changes, so at rest each component carries its
   smallest name. Labels are written to the shared checkpoint folder between
   rounds.
2. Every component is clustered in one ``applyInPandas`` pass, unless it has more
   close pairs than a matrix of ``max_component`` names has places. The pass holds
   its close pairs and no more: the closest pair of clusters is merged while it lies within the cut, a
   merged cluster keeping the neighbours that both had, each at the larger of
   the two distances. Ties go to the pair whose earlier-seen members were seen
   first.
3. Larger components, which a single task should not hold, are clustered by
   distributed rounds of reciprocal nearest-neighbour merges (``linkage_rounds``):
   each cluster picks its closest mergeable cluster and pairs that pick each
   other merge. Complete linkage is reducible, so these are merges of the
   one-at-a-time agglomeration, many per round.

Both paths give a complete-linkage clustering: inside a cluster every pair is
within the cut, and no two clusters could still merge.
"""

from __future__ import annotations

from heapq import heapify, heappop, heapreplace
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.ids import assign_ids
from vellum.session import run_folder

# Distances are compared after rounding to this many decimals (as the pair search does).
DISTANCE_DECIMALS = 9


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(name, comp) for every name on an edge of ``edges`` (name_a, name_b); comp is the smallest name."""
    spark = edges.sparkSession
    one_way = F.struct(F.col("name_a").alias("src"), F.col("name_b").alias("dst"))
    other_way = F.struct(F.col("name_b").alias("src"), F.col("name_a").alias("dst"))
    both = edges.select(F.inline(F.array(one_way, other_way)))
    both.write.parquet(f"{folder}/adjacent")
    both = spark.read.parquet(f"{folder}/adjacent")
    labels = both.groupBy(F.col("src").alias("name")).agg(F.least(F.min("dst"), F.first("src")).alias("comp"))
    labels.write.parquet(f"{folder}/labels_0")
    labels = spark.read.parquet(f"{folder}/labels_0")
    for round_no in count(1):  # labels only decrease, so this ends
        ends = both.join(labels.select(F.col("name").alias("src"), F.col("comp").alias("cs")), "src").join(
            labels.select(F.col("name").alias("dst"), F.col("comp").alias("cd")), "dst"
        )
        # each edge offers the smaller label to its own end and to the node named by the larger label
        offers = ends.select(F.col("src").alias("target"), F.col("cd").alias("offer")).unionByName(
            ends.where(F.col("cs") != F.col("cd")).select(
                F.greatest("cs", "cd").alias("target"), F.least("cs", "cd").alias("offer")
            )
        )
        best = offers.groupBy(F.col("target").alias("name")).agg(F.min("offer").alias("offer"))
        current = labels.join(best, "name", "left").select(
            "name", F.col("comp").alias("before"), F.least("comp", F.coalesce("offer", "comp")).alias("comp")
        )
        for _ in range(2):
            # pointer jumping: take the label of one's label
            current = current.alias("s").join(
                current.select(F.col("name").alias("via"), F.col("comp").alias("via_comp")),
                F.col("s.comp") == F.col("via"),
                "left",
            ).select("name", "before", F.least("comp", F.coalesce("via_comp", "comp")).alias("comp"))
        current.select("name", "comp", (F.col("comp") != F.col("before")).alias("moved")).write.parquet(
            f"{folder}/labels_{round_no}"
        )
        fresh = spark.read.parquet(f"{folder}/labels_{round_no}")
        labels = fresh.select("name", "comp")
        if fresh.where("moved").isEmpty():
            return labels


def _cluster_component(rows: pd.DataFrame) -> pd.DataFrame:
    """Complete linkage of one component from its close pairs (name_a, name_b, distance, seen_a, seen_b)."""
    names = pd.concat([rows["name_a"], rows["name_b"]], ignore_index=True)
    seen = pd.concat([rows["seen_a"], rows["seen_b"]], ignore_index=True)
    members = pd.DataFrame({"name": names, "seen": seen}).drop_duplicates("name").sort_values("seen")
    index = {name: i for i, name in enumerate(members["name"])}
    a = rows["name_a"].map(index).tolist()
    b = rows["name_b"].map(index).tolist()
    # members are sorted by first sighting, so index order is seen order
    closest = list({(d, min(i, j), max(i, j)) for d, i, j in zip(rows["distance"].round(DISTANCE_DECIMALS).tolist(), a, b)})
    near: list[dict[int, float]] = [{} for _ in index]
    for d, i, j in closest:
        near[i][j] = near[j][i] = d
    heapify(closest)
    cluster = list(range(len(index)))
    while closest:
        d, i, j = closest[0]
        now = near[i].get(j)
        if now is None:
            heappop(closest)
        elif now > d:  # merging has lengthened it since
            heapreplace(closest, (now, i, j))
        else:
            heappop(closest)
            cluster[j] = i
            mine, other = near[i], near[j]
            near[j] = {}
            for k in other:
                del near[k][j]
            for k in [k for k in mine if k not in other]:
                del mine[k], near[k][i]
            for k in mine:
                mine[k] = near[k][i] = max(mine[k], other[k])
    for j, i in enumerate(cluster):  # a cluster is named by an earlier member, so that one's own is known
        cluster[j] = cluster[i]
    spelling = members["name"].to_numpy()
    return pd.DataFrame({"name": spelling, "consolidated": spelling[cluster]})


def complete_linkage(
    names: DataFrame, pairs: DataFrame, max_component: int = 1000
) -> DataFrame:
    """Cluster ``names`` (name, first_seen) using ``pairs`` (name_a, name_b, distance).

    Returns (name, consolidated): every member takes the spelling of its
    cluster's earliest-seen member. ``first_seen`` must be unique per name.
    Components with more than ``max_component`` squared pairs go to the distributed rounds.
    """
    spark = names.sparkSession
    folder = run_folder(spark, "complete_linkage")
    seen = assign_ids(names.select("name", "first_seen"), ["first_seen", "name"], "seen")
    seen.write.parquet(f"{folder}/seen")
    seen = spark.read.parquet(f"{folder}/seen")
    pairs.select("name_a", "name_b", "distance").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    comps = connected_components(edges, folder)
    degree = edges.groupBy(F.col("name_a").alias("name")).agg(F.count(F.lit(1)).alias("pairs"))
    sizes = comps.join(degree, "name").groupBy("comp").agg((F.sum("pairs") <= max_component**2).alias("fits"))
    sized = comps.join(sizes, "comp")
    small = sized.where("fits").select(F.col("name").alias("name_a"), "comp")
    small_edges = (
        edges.join(small, "name_a")
        .join(seen.select(F.col("name").alias("name_a"), F.col("seen").alias("seen_a")), "name_a")
        .join(seen.select(F.col("name").alias("name_b"), F.col("seen").alias("seen_b")), "name_b")
    )
    clustered = small_edges.groupBy("comp").applyInPandas(_cluster_component, "name string, consolidated string")
    large = sized.where("not fits").select("name")
    large_names = names.join(large, "name", "left_semi")
    large_edges = edges.join(large.select(F.col("name").alias("name_a")), "name_a", "left_semi")
    spread = linkage_rounds(large_names, large_edges) if not large.isEmpty() else None
    singles = names.join(comps.select("name"), "name", "left_anti").select("name", F.col("name").alias("consolidated"))
    out = clustered.unionByName(singles)
    out = out if spread is None else out.unionByName(spread)
    # stored once, so every table built on the clusters reads them instead of clustering again
    out.write.parquet(f"{folder}/clusters")
    return spark.read.parquet(f"{folder}/clusters")


def linkage_rounds(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cluster ``names`` (name, first_seen) using ``pairs`` (name_a, name_b, distance) in distributed rounds.

    Returns (name, consolidated): every member takes the spelling of its
    cluster's earliest-seen member. ``first_seen`` must be unique per name.
    """
    spark = names.sparkSession
    folder = run_folder(spark, "complete_linkage")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored(names.select("name", F.col("name").alias("cid"), F.col("first_seen").alias("cord")), "members_0")
    edges = stored(
        pairs.select("name_a", "name_b", F.round("distance", DISTANCE_DECIMALS).alias("distance")), "edges"
    )
    for round_no in count(1):  # every round but the last merges clusters, so this ends
        ma = members.select(F.col("name").alias("name_a"), F.col("cid").alias("ca"), F.col("cord").alias("oa"))
        mb = members.select(F.col("name").alias("name_b"), F.col("cid").alias("cb"), F.col("cord").alias("ob"))
        cross = edges.join(ma, "name_a").join(mb, "name_b").where(F.col("ca") != F.col("cb"))
        lo_first = F.col("oa") < F.col("ob")
        cross = cross.select(
            F.when(lo_first, F.col("ca")).otherwise(F.col("cb")).alias("c1"),
            F.when(lo_first, F.col("oa")).otherwise(F.col("ob")).alias("o1"),
            F.when(lo_first, F.col("cb")).otherwise(F.col("ca")).alias("c2"),
            F.when(lo_first, F.col("ob")).otherwise(F.col("oa")).alias("o2"),
            "distance",
        )
        sizes = members.groupBy("cid").agg(F.count(F.lit(1)).alias("size"))
        linked = (
            cross.groupBy("c1", "o1", "c2", "o2")
            .agg(F.max("distance").alias("d"), F.count(F.lit(1)).alias("n"))
            .join(sizes.select(F.col("cid").alias("c1"), F.col("size").alias("s1")), "c1")
            .join(sizes.select(F.col("cid").alias("c2"), F.col("size").alias("s2")), "c2")
            .where(F.col("n") == F.col("s1") * F.col("s2"))
        )
        both_ways = linked.select(
            F.col("c1").alias("c"), F.col("c2").alias("p"), F.col("o2").alias("po"), "d"
        ).unionByName(linked.select(F.col("c2").alias("c"), F.col("c1").alias("p"), F.col("o1").alias("po"), "d"))
        nearest = both_ways.groupBy("c").agg(F.min_by("p", F.struct("d", "po", "p")).alias("nn"))
        n1 = nearest.select(F.col("c").alias("c1"), F.col("nn").alias("w1"))
        n2 = nearest.select(F.col("c").alias("c2"), F.col("nn").alias("w2"))
        mutual = (
            linked.select("c1", "o1", "c2")
            .join(n1, "c1")
            .join(n2, "c2")
            .where((F.col("w1") == F.col("c2")) & (F.col("w2") == F.col("c1")))
            .select(F.col("c2").alias("cid"), F.col("c1").alias("new_cid"), F.col("o1").alias("new_cord"))
        )
        mutual = stored(mutual, f"merges_{round_no}")
        if mutual.isEmpty():
            break
        members = stored(
            members.join(mutual, "cid", "left").select(
                "name",
                F.coalesce("new_cid", "cid").alias("cid"),
                F.coalesce("new_cord", "cord").alias("cord"),
            ),
            f"members_{round_no}",
        )
    return members.select("name", F.col("cid").alias("consolidated"))
