"""Graph walks over identities: who created whom, and which roles users can reach.

Both are iterative joins over edge tables. Each round is one distributed
join; state is checkpointed to the cluster's shared checkpoint folder so
lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.json import json_scalar
from auditlens.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node connected to it, for every node of ``links`` (``a``, ``b``).

    Two steps alternate until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows. A chain
    shrinks by a factor each time, so long ones end after few steps.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, edges = None, _cut(ordered.distinct())
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _cut(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def creation_chains(lifecycle: DataFrame) -> DataFrame:
    """Follow each user's creator while the creator is itself a created user.

    Pointer jumping: every round, a node not yet at a root jumps to its
    target's target and adds the target's depth, so chains of length n
    resolve in about log2(n) rounds. A walk longer than the number of users
    must revisit a user: such nodes, and every node whose walk reaches them,
    get NULL root and depth.
    """
    edges = lifecycle.select(F.col("user_name").alias("node"), F.col("creator").alias("parent"))
    users = edges.select(F.col("node").alias("_u")).distinct()
    n_users = users.count()
    state = (
        edges.join(users, edges["parent"] == users["_u"], "left")
        .select(
            "node",
            F.col("parent").alias("target"),
            F.lit(1).cast("long").alias("depth"),
            F.col("_u").isNull().alias("done"),
            F.lit(False).alias("cyc"),
        )
    )
    state = _cut(state)
    while not state.where(~F.col("done")).isEmpty():
        s = state.alias("s")
        t = state.alias("t")
        j = s.join(t, F.col("s.target") == F.col("t.node"), "left")
        active = ~F.col("s.done")
        hit_cycle = F.coalesce(F.col("t.cyc"), F.lit(False))
        depth = F.when(active, F.col("s.depth") + F.col("t.depth")).otherwise(F.col("s.depth"))
        nxt = j.select(
            F.col("s.node").alias("node"),
            F.when(active, F.col("t.target")).otherwise(F.col("s.target")).alias("target"),
            depth.alias("depth"),
            F.when(active, F.col("t.done") | hit_cycle).otherwise(F.col("s.done")).alias("_done"),
            F.when(active, hit_cycle).otherwise(F.col("s.cyc")).alias("_cyc"),
        )
        too_long = ~F.col("_done") & (F.col("depth") > n_users)
        state = _cut(
            nxt.select(
                "node",
                "target",
                "depth",
                (F.col("_done") | too_long).alias("done"),
                (F.col("_cyc") | too_long).alias("cyc"),
            )
        )
    return edges.join(state, "node").select(
        F.col("node").alias("user_name"),
        F.col("parent").alias("creator"),
        F.when(~F.col("cyc"), F.col("target")).alias("root"),
        F.when(~F.col("cyc"), F.col("depth")).cast("long").alias("depth"),
    )


def assumption_edges(events: DataFrame) -> DataFrame:
    """Observed successful role assumptions as edges from a user or role to a role."""
    e = events.where(
        (F.col("eventName") == "AssumeRole")
        & (F.col("eventSource") == "sts.amazonaws.com")
        & F.col("errorCode").isNull()
    )
    kind = F.col("userIdentity.type")
    return (
        e.select(
            F.when(kind == "IAMUser", F.lit("user")).when(kind == "AssumedRole", F.lit("role")).alias("src_kind"),
            F.when(kind == "IAMUser", F.col("userIdentity.userName"))
            .when(kind == "AssumedRole", F.col("userIdentity.sessionContext.sessionIssuer.userName"))
            .alias("src"),
            F.substring_index(json_scalar("requestParameters", "roleArn"), "/", -1).alias("dst"),
        )
        .where(F.col("src_kind").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def role_assumption_paths(events: DataFrame) -> DataFrame:
    """Roles each IAM user can reach through chains of observed assumptions, with the
    fewest hops. Breadth-first, one join per hop, until a hop reaches nothing
    new; a pair is final the first round it is reached. The events are read
    once, for the edges."""
    edges = _cut(assumption_edges(events))
    role_edges = edges.where(F.col("src_kind") == "role").select(
        F.col("src").alias("_from"), F.col("dst").alias("_to")
    )
    reached = _cut(
        edges.where(F.col("src_kind") == "user")
        .select(F.col("src").alias("origin_user"), F.col("dst").alias("role_name"))
        .distinct()
        .withColumn("hops", F.lit(1).cast("long"))
    )
    frontier = reached
    while not frontier.isEmpty():
        step = (
            frontier.join(role_edges, frontier["role_name"] == role_edges["_from"])
            .select("origin_user", F.col("_to").alias("role_name"), (F.col("hops") + 1).alias("hops"))
            .distinct()
        )
        frontier = _cut(step.join(reached, ["origin_user", "role_name"], "left_anti"))
        reached = _cut(reached.unionByName(frontier))
    return reached
