"""Deal documents to shards of equal size so that linked documents meet in the same shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.positions import with_positions
from drivefit.llm.scratch import Scratch


def exchanges(rows: dict[tuple[int, int], int], shards: int, capacity: int) -> list[tuple[int, int, int, float, float]]:
    """Which links leave overfull shards, so that as many rows go as have come in.

    `rows` has the linked rows by shard and size class (the logarithm of the
    link's size).  Small links leave first, and only for shards with room for a
    whole one.  Returns shard, size class, new shard, and the stretch of 0 to 1
    in which the random number of a leaving link falls.
    """
    load = [sum(n for (at, _), n in rows.items() if at == shard) for shard in range(shards)]
    leaving = []
    for (shard, size_class), n in sorted(rows.items(), key=lambda item: (item[0][1], item[0][0])):
        gone = 0
        for other in range(shards):
            some = min(load[shard] - capacity, n - gone, capacity - load[other])
            if some >= max(2 << size_class, capacity // 100):
                leaving.append((shard, size_class, other, gone / n, (gone + some) / n))
                gone += some
                load[shard] -= some
                load[other] += some
    return leaving


def propagate_labels(members: DataFrame, shards: int, capacity: int, rounds: int, scratch: Scratch) -> DataFrame:
    """Move linked rows to the shard where most of their links are.

    `members` holds `id`, `link` (rows with the same link are neighbours) and
    `shard`.  In each round every link names the shard that holds most of it,
    full or not, and its rows elsewhere move there.  For the rows that enter a
    full shard others leave it, as whole links (see `exchanges`).  A link larger
    than a shard stays in one piece here.  Ends when no link is split and no
    exchange is left to make.
    Returns the same columns.
    """
    for turn in range(rounds):
        held = members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("rows"))
        homes = scratch.store(held.groupBy("link").agg(
            F.max(F.struct("rows", F.xxhash64("link", "shard"), "shard"))["shard"].alias("home"),
            F.floor(F.log2(F.sum("rows"))).cast("int").alias("size_class"), F.sum("rows").alias("size"),
            (F.count(F.lit(1)) > 1).alias("split")))
        loads = homes.groupBy("home", "size_class").agg(F.sum("size").alias("rows"), F.max("split").alias("split")).collect()
        leaving = exchanges({(r["home"], r["size_class"]): r["rows"] for r in loads}, shards, capacity)
        if not leaving and not any(r["split"] for r in loads):
            break
        plan = members.sparkSession.createDataFrame(leaving, "home int, size_class int, _other int, _from double, _upto double")
        luck = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        # Stored before the join, so that a link with very many rows can be split over tasks.
        named = scratch.store(
            homes.withColumn("_luck", luck).join(F.broadcast(plan).alias("p"), (homes["home"] == F.col("p.home"))
                & (homes["size_class"] == F.col("p.size_class")) & (F.col("_luck") >= F.col("_from")) & (F.col("_luck") < F.col("_upto")), "left")
            .select("link", F.coalesce("_other", homes["home"]).alias("shard")))
        members = scratch.store(members.select("id", "link").join(named, "link"))
    return members


def balanced_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 8,
                    rounds: int = 6) -> DataFrame:
    """Shard and place of every document; documents with equal texts are linked.

    Row counts of the shards differ by one at most.  Documents start in shards
    drawn by hash, and label propagation then gathers the linked ones (see
    `propagate_labels`).  At last the documents, in the order of their shard
    and link, are cut into stretches of equal length.  Unlinked documents
    come last in each shard, so the cuts fall among them where they can and
    split at most one link each, also where all documents are linked.

    Returns one row per row of `docs`: the id, `size` (UTF-8 bytes and 1),
    `text_crc32`, `shard` and `slot` (0, 1, 2, ... in the shard).  A null text
    counts as an empty one.  Neither texts nor groups of equal texts are ever
    gathered in one task.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = scratch.store(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.lit(1)).alias("link"),
        F.pmod(F.xxhash64(id_column, F.lit(5)), F.lit(shards)).cast("int").alias("shard")))
    linked = scratch.store(rows.groupBy("link").count().where("count > 1").select("link"))
    members = scratch.store(rows.join(linked, "link").select("id", "link", "shard"))
    total = rows.count()
    settled = propagate_labels(members, shards, -(-total // shards), rounds, scratch)
    placed = rows.join(settled.groupBy("id").agg(F.min("shard").alias("_shard")), "id", "left")
    ordered = with_positions(scratch.store(placed.select(
        "id", "size", "text_crc32", "link", F.coalesce("_shard", "shard").alias("near"), F.col("_shard").isNull().alias("alone"))),
        ["near", "alone", "link", "id"], scratch)
    least, more = divmod(total, shards)  # the first `more` shards take one row more
    wide = more * (least + 1)
    shard = F.when(F.col("position") < wide, F.floor(F.col("position") / (least + 1))).otherwise(
        more + F.floor((F.col("position") - wide) / max(1, least)))
    start = F.col("shard") * least + F.least("shard", F.lit(more))
    return ordered.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - start).alias("slot"))
