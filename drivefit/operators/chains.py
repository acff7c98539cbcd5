"""Follow each scene's sample chain (first sample, then `next` links) without a driver-side walk.

Samples form a functional graph: every current sample has at most one
successor, its `next` token when that names a current sample.  Walking one
link per round would need as many Spark rounds as the longest chain, so the
walk uses pointer doubling: after round k every sample knows where 2^k links
lead, or its distance to the end of its chain and the sample that ends it.
Only samples that haven't reached the end yet take part in the next round, and
O(log L) rounds settle all of them.

A scene's chain is then the path from its first sample.  Whether one of the
scene's own samples lies on that path is a level-ancestor question (is it
the sample reached after `dist(first) - dist(sample)` links?), answered by
binary lifting over the stored doubling levels: one query per scene sample,
never one per pair of samples.

A chain that runs into a loop ends when it would revisit a sample: it visits
its tail (the samples before the loop) and then the whole loop once.  The
samples still moving after more links than any ending chain can have are exactly
the looping ones, and the samples they reach are exactly the loop members.
Each loop is named by its smallest token (a minimum carried along the
doubling levels), its length is a count per name, each tail length comes
from binary lifting, and the last sample visited is the loop predecessor of
the sample where the tail enters the loop.  So loops also take O(log L)
rounds, however long they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.sources.scratch import Scratch


def _successors(samples: DataFrame) -> DataFrame:
    """(v, succ): the next sample when `next` names a current sample, else null."""
    nodes = samples.select(F.col("token").alias("v"), F.col("next").alias("_next"))
    known = samples.select(F.col("token").alias("_next"), F.lit(True).alias("_known"))
    return nodes.join(known, "_next", "left").select(
        "v", F.when(F.col("_known") & (F.col("_next") != ""), F.col("_next")).alias("succ")
    )


def _stored(df: DataFrame) -> DataFrame:
    """The rows, written to files and read from there.

    A checkpoint would keep Spark's size estimate of the join behind it, which is
    a product: it would double its digits with every round until the driver has
    no memory for them.
    """
    return Scratch(df.sparkSession).store(df)


def _double(samples: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The doubling levels, and where every sample ends up: v, term, dist, looping, mn.

    Level k has a row for each sample with at least 2^k links before it, and
    the sample `e` they lead to.  A sample whose chain ends sooner is settled
    and takes no further part, so each round moves only what is left.
    """
    succ = _stored(_successors(samples))
    # `mn` is the smallest token among the links taken, which names a loop once the walk has
    # gone round it.
    moving = succ.where("succ IS NOT NULL").select("v", F.col("succ").alias("e"), F.lit(None).cast("bigint").alias("dist"), F.col("v").alias("mn"))
    settled = succ.where("succ IS NULL").select("v", F.col("v").alias("e"), F.lit(0).cast("bigint").alias("dist"), F.col("v").alias("mn"))
    levels: list[DataFrame] = []
    width, longest = 1, None
    while left := moving.count():
        levels.append(moving)
        # A chain that ends has at most `width` links beyond its samples that are still moving.
        longest = min(longest or width + left, width + left)
        if width >= longest:
            break
        ahead = moving.unionByName(settled).select(
            F.col("v").alias("e"), F.col("e").alias("e2"), F.col("dist").alias("dist2"), F.col("mn").alias("mn2"))
        stepped = _stored(moving.join(ahead, "e").select(
            "v", F.col("e2").alias("e"), (F.col("dist2") + width).alias("dist"), F.least("mn", "mn2").alias("mn")))
        moving, settled = stepped.where("dist IS NULL"), settled.unionByName(stepped.where("dist IS NOT NULL"))
        width *= 2
    # Samples still moving after more links than any chain with an end has sit on or lead into a loop.
    return levels, settled.unionByName(moving).select(
        "v", F.col("e").alias("term"), "dist", F.col("dist").isNull().alias("looping"), "mn")


def sample_chain_walk(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Per current scene: chain length from its first sample, whether it reaches the declared last
    sample, samples visited from other scenes, and the declared sample count."""
    levels, final = _double(samples)
    heads = scenes.select(
        F.col("token").alias("scene_token"), F.col("first_sample_token").alias("v"),
        "last_sample_token", F.col("nbr_samples").alias("declared_samples"),
    )
    started = heads.join(final, "v", "left")
    plain = started.where(~F.coalesce(F.col("looping"), F.lit(False)))
    looping = started.where("looping")

    # Same-scene samples on the path: level-ancestor check by binary lifting.
    members = samples.select(F.col("token").alias("u"), "scene_token").join(
        final.select(F.col("v").alias("u"), F.col("term").alias("u_term"), F.col("dist").alias("u_dist"),
                     F.col("looping").alias("u_looping")), "u", "inner")
    queries = plain.where(F.col("dist").isNotNull()).select("scene_token", F.col("v").alias("cur"), "term", "dist").join(
        members, "scene_token", "inner"
    ).where((F.col("u_term") == F.col("term")) & (F.col("u_dist") <= F.col("dist")) & ~F.col("u_looping"))
    state = queries.select("scene_token", "u", "cur", (F.col("dist") - F.col("u_dist")).alias("rem"))
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        jump = levels[k].select(F.col("v").alias("cur"), F.col("e").alias("_to"))
        moving = state.where(F.col("rem") >= step).join(jump, "cur", "inner").select(
            "scene_token", "u", F.col("_to").alias("cur"), (F.col("rem") - step).alias("rem"))
        state = _stored(moving.unionByName(state.where(F.col("rem") < step)))
    on_path = state.where(F.col("cur") == F.col("u")).groupBy("scene_token").agg(F.count(F.lit(1)).alias("_own"))

    plain_out = plain.join(on_path, "scene_token", "left").select(
        "scene_token",
        F.when(F.col("dist").isNotNull(), F.col("dist") + 1).otherwise(0).cast("bigint").alias("chain_length"),
        F.coalesce(F.col("term") == F.col("last_sample_token"), F.lit(False)).alias("reaches_last"),
        F.when(F.col("dist").isNotNull(), F.col("dist") + 1 - F.coalesce(F.col("_own"), F.lit(0)))
        .otherwise(0).cast("bigint").alias("foreign_samples"),
        "declared_samples",
    )
    if final.where(F.col("looping")).limit(1).count() == 0:
        return plain_out
    return plain_out.unionByName(_walk_loops(looping, levels, final, samples))


def _lift(state: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Move every `cur` forward by `rem` links (0 <= rem < 2^len(levels)) by binary lifting."""
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        jump = levels[k].select(F.col("v").alias("cur"), F.col("e").alias("_to"))
        moving = state.where(F.col("rem") >= step).join(jump, "cur", "inner").drop("cur").withColumnRenamed(
            "_to", "cur").withColumn("rem", F.col("rem") - step)
        state = _stored(moving.unionByName(state.where(F.col("rem") < step)))
    return state


class _Loops(NamedTuple):
    """The samples that walk round a loop for ever."""

    nodes: DataFrame  # v: samples on a loop or leading into one
    members: DataFrame  # v: samples on a loop
    jumps: list[DataFrame]  # the doubling levels of `nodes`, with whether a jump ends on a loop
    name: DataFrame  # v, m: the smallest token of the loop that v is on


def _find_loops(levels: list[DataFrame], final: DataFrame) -> _Loops:
    nodes = _stored(final.where(F.col("looping")).select("v", F.col("term").alias("far")))
    # The samples reached after more links than there are looping samples are the loop members.
    members = _stored(nodes.select(F.col("far").alias("v")).distinct())
    member_flag = members.select(F.col("v").alias("e"), F.lit(True).alias("e_loop"))
    jumps = [
        _stored(level.join(nodes, "v", "left_semi").select("v", "e").join(member_flag, "e", "left").select(
            "v", "e", F.coalesce(F.col("e_loop"), F.lit(False)).alias("e_loop")))
        for level in levels
    ]
    # The smallest token within 2^len(levels) links of a member covers its loop.
    name = final.join(members, "v", "left_semi").select("v", F.col("mn").alias("m"))
    return _Loops(nodes, members, jumps, name)


def _tails(starts: DataFrame, loops: _Loops) -> DataFrame:
    """(u, tail, entry): links before the loop, and the loop sample the chain enters."""
    flagged = starts.join(loops.members.select(F.col("v").alias("u"), F.lit(True).alias("_in")), "u", "left")
    on_loop = flagged.where(F.col("_in").isNotNull()).select(
        "u", F.lit(0).cast("bigint").alias("tail"), F.col("u").alias("entry"))
    state = flagged.where(F.col("_in").isNull()).select("u", F.col("u").alias("cur"), F.lit(0).cast("bigint").alias("d"))
    for k in range(len(loops.jumps) - 1, -1, -1):
        jump = loops.jumps[k].select(F.col("v").alias("cur"), F.col("e").alias("_to"), F.col("e_loop").alias("_tl"))
        state = _stored(state.join(jump, "cur", "inner").select(
            "u",
            F.when(~F.col("_tl"), F.col("_to")).otherwise(F.col("cur")).alias("cur"),
            F.when(~F.col("_tl"), F.col("d") + (1 << k)).otherwise(F.col("d")).alias("d"),
        ))
    first = loops.jumps[0].select(F.col("v").alias("cur"), F.col("e").alias("entry"))
    off_loop = state.join(first, "cur", "inner").select("u", (F.col("d") + 1).alias("tail"), "entry")
    return off_loop.unionByName(on_loop)


def _enter_loops(looping: DataFrame, loops: _Loops) -> DataFrame:
    """Per scene whose chain runs into a loop: `tail`, `entry`, `loop_length`, loop name `m` and `_last`, visited last."""
    sizes = loops.name.groupBy("m").agg(F.count(F.lit(1)).alias("loop_length"))
    before = loops.jumps[0].join(loops.members, "v", "left_semi").select(F.col("v").alias("_last"), F.col("e").alias("entry"))
    heads = _tails(looping.select(F.col("v").alias("u")).distinct(), loops).withColumnRenamed("u", "v")
    return (
        looping.select("scene_token", "v", "last_sample_token", "declared_samples")
        .join(heads, "v", "inner")
        .join(loops.name.select(F.col("v").alias("entry"), "m"), "entry", "inner")
        .join(sizes, "m", "inner")
        .join(before, "entry", "inner")
    )


def _walk_loops(looping: DataFrame, levels: list[DataFrame], final: DataFrame, samples: DataFrame) -> DataFrame:
    """Chains that run into a loop: the tail before the loop, then the loop once."""
    loops = _find_loops(levels, final)
    walked = _stored(_enter_loops(looping, loops))
    # Own samples on the loop: loop members per (loop name, scene).
    own_loop = loops.name.join(samples.select(F.col("token").alias("v"), "scene_token"), "v", "inner").groupBy(
        "m", "scene_token").agg(F.count(F.lit(1)).alias("_own_loop"))
    # Own samples on the tail: a looping, off-loop sample of the scene that the walk reaches
    # after tail(first) - tail(sample) links.
    members = samples.select(F.col("token").alias("u"), "scene_token").join(
        loops.nodes.select(F.col("v").alias("u")), "u", "left_semi").join(
        loops.members.withColumnRenamed("v", "u"), "u", "left_anti")
    member_tails = _tails(members.select("u"), loops).join(loops.name.select(F.col("v").alias("entry"), F.col("m").alias("u_m")), "entry")
    candidates = walked.select("scene_token", F.col("v").alias("cur"), "tail", "m").join(members, "scene_token").join(
        member_tails.select("u", F.col("tail").alias("u_tail"), "u_m"), "u"
    ).where((F.col("u_m") == F.col("m")) & (F.col("u_tail") <= F.col("tail")))
    reached = _lift(candidates.select("scene_token", "u", "cur", (F.col("tail") - F.col("u_tail")).alias("rem")), loops.jumps)
    own_tail = reached.where(F.col("cur") == F.col("u")).groupBy("scene_token").agg(F.count(F.lit(1)).alias("_own_tail"))
    out = walked.join(own_loop, ["m", "scene_token"], "left").join(own_tail, "scene_token", "left")
    length = F.col("tail") + F.col("loop_length")
    return out.select(
        "scene_token",
        length.cast("bigint").alias("chain_length"),
        F.coalesce(F.col("_last") == F.col("last_sample_token"), F.lit(False)).alias("reaches_last"),
        (length - F.coalesce(F.col("_own_loop"), F.lit(0)) - F.coalesce(F.col("_own_tail"), F.lit(0)))
        .cast("bigint").alias("foreign_samples"),
        "declared_samples",
    )


def sample_chain_loops(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Per current scene: how its sample chain ends, and the loop it runs into, if any.

    `ending` is `loop` when a `next` names a sample visited before, otherwise
    `complete` when the walk stops at the scene's declared last sample, and
    `truncated` when it stops elsewhere or never starts.
    """
    levels, final = _double(samples)
    started = scenes.select(
        F.col("token").alias("scene_token"), F.col("first_sample_token").alias("v"), "last_sample_token",
        F.col("nbr_samples").alias("declared_samples"),
    ).join(final, "v", "left")
    looping = started.where("looping")
    plain = started.where("NOT coalesce(looping, false)").select(
        "scene_token", F.coalesce(F.col("dist") + 1, F.lit(0)).cast("bigint").alias("visited_samples"),
        F.when(F.col("term") == F.col("last_sample_token"), "complete").otherwise("truncated").alias("ending"),
        F.lit(None).cast("string").alias("loop_start"), F.lit(0).cast("bigint").alias("loop_samples"))
    if looping.isEmpty():
        return plain
    walked = _enter_loops(looping, _find_loops(levels, final))
    return plain.unionByName(walked.select(
        "scene_token", (F.col("tail") + F.col("loop_length")).cast("bigint").alias("visited_samples"),
        F.lit("loop").alias("ending"), F.col("entry").alias("loop_start"), F.col("loop_length").alias("loop_samples")))
