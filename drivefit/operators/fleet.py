"""Fleet-wide sensor and label analyses beyond the readiness score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import count_true, us_to_ms
from drivefit.operators.checks import roll_up_to_scene, sample_spreads
from drivefit.operators.in_time import with_neighbours
from drivefit.session import work_folder


def channel_offset_profile(key_frames: DataFrame, samples: DataFrame) -> DataFrame:
    """Per channel: how far key frames fire from their sample's instant (min, mean, max in ms)."""
    instants = samples.select(F.col("token").alias("sample_token"), F.col("timestamp").alias("_sample_ts"))
    offsets = key_frames.where(F.col("channel").isNotNull()).join(instants, "sample_token", "inner").select(
        "channel", "modality", (F.col("timestamp") - F.col("_sample_ts")).alias("_offset")
    )
    agg = offsets.groupBy("channel").agg(
        F.first("modality", ignorenulls=True).alias("modality"),
        F.count(F.lit(1)).alias("key_frames"),
        F.min("_offset").alias("_min"),
        F.sum("_offset").alias("_sum"),
        F.max("_offset").alias("_max"),
    )
    return agg.select(
        "channel", "modality", "key_frames",
        us_to_ms(F.col("_min")).alias("min_offset_ms"),
        (F.col("_sum") / F.col("key_frames") / F.lit(1000.0)).alias("mean_offset_ms"),
        us_to_ms(F.col("_max")).alias("max_offset_ms"),
    )


def log_sync_drift(key_frames: DataFrame, samples: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per drive log and camera channel: the trend of the camera-lidar offset over the log's time span.

    A camera key frame's offset is its distance from its sample's first lidar
    key frame.  The trend is the slope of the least-squares line of offset
    over lidar time.  Times are taken from the start of the log, so that
    the sums keep microseconds apart.
    """
    logs = samples.join(scenes.select(F.col("token").alias("scene_token"), "log_token"), "scene_token").where(
        F.col("log_token").isNotNull())
    starts = logs.groupBy("log_token").agg(F.coalesce(F.min("timestamp"), F.lit(0)).alias("_start"))
    sample_log = logs.select(F.col("token").alias("sample_token"), "log_token")
    lidar = key_frames.where("modality = 'lidar'").groupBy("sample_token").agg(F.min("timestamp").alias("_lidar"))
    points = (
        key_frames.where("modality = 'camera' AND channel IS NOT NULL AND timestamp IS NOT NULL").select("sample_token", "channel", "timestamp")
        .join(lidar.where("_lidar IS NOT NULL"), "sample_token").join(sample_log, "sample_token").join(starts, "log_token")
        .select("log_token", "channel", (F.col("_lidar") - F.col("_start")).alias("_at"), (F.col("timestamp") - F.col("_lidar")).alias("_offset")))
    at, offset = F.col("_at").cast("double"), F.col("_offset").cast("double")
    trend = points.groupBy("log_token", "channel").agg(
        F.count(F.lit(1)).alias("key_frames"), (F.max("_at") - F.min("_at")).alias("_span"), F.sum("_offset").alias("_sum"),
        F.covar_pop(offset, at).alias("_together"), F.var_pop(at).alias("_spread"))
    return trend.select(
        "log_token", "channel", "key_frames", (F.col("_span") / F.lit(1_000_000.0)).alias("span_seconds"),
        (F.col("_sum") / F.col("key_frames") / F.lit(1000.0)).alias("mean_offset_ms"),
        F.when(F.col("_span") > 0, F.col("_together") / F.col("_spread") * F.lit(3_600_000.0)).alias("drift_ms_per_hour"))


def sync_pass_rate_by_scene(key_frames: DataFrame, sample_scene: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scene: share of its samples whose camera-lidar spread is within the threshold."""
    spreads = sample_spreads(key_frames, config.sync_modalities).join(sample_scene, "sample_token", "inner")
    agg = spreads.groupBy("scene_token").agg(
        F.count(F.lit(1)).alias("samples_checked"),
        count_true(F.col("spread_us") <= F.lit(config.sync_threshold_us)).alias("samples_within"),
    )
    return agg.withColumn("pass_rate", F.col("samples_within") / F.col("samples_checked"))


def _channel_presence(key_frames: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """(scene_token, channel, key_frames, samples_with_channel) from one row per sample and channel."""
    per_sample = key_frames.where(F.col("channel").isNotNull()).groupBy("sample_token", "channel").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_sample.join(sample_scene, "sample_token", "inner").groupBy("scene_token", "channel").agg(
        F.sum("_n").alias("key_frames"), F.count(F.lit(1)).alias("samples_with_channel")
    )


def channel_counts_by_scene(key_frames: DataFrame, samples: DataFrame) -> DataFrame:
    """Per scene and channel: key frames, samples having the channel, and coverage of the scene's samples."""
    sample_scene = samples.select(F.col("token").alias("sample_token"), "scene_token")
    presence = _channel_presence(key_frames, sample_scene)
    totals = samples.groupBy("scene_token").agg(F.count(F.lit(1)).alias("scene_samples"))
    return presence.join(totals, "scene_token", "inner").select(
        "scene_token", "channel",
        F.col("key_frames").cast("bigint").alias("key_frames"),
        F.col("samples_with_channel").cast("bigint").alias("samples_with_channel"),
        F.col("scene_samples").cast("bigint").alias("scene_samples"),
        (F.col("samples_with_channel") / F.col("scene_samples")).alias("coverage"),
    )


def missing_channels_by_scene(key_frames: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Per scene with key frames: the fleet's usual channels that it lacks.

    A channel is usual when at least half of the scenes with key frames
    record it.  The key frames are reduced once to the set of channels of
    every scene.  That small table is kept, and both the usual channels and
    the missing ones follow from it.
    """
    work_folder(key_frames.sparkSession)
    per_sample = key_frames.groupBy("sample_token").agg(F.collect_set("channel").alias("_channels")).join(sample_scene, "sample_token")
    present = per_sample.select("scene_token", F.explode_outer("_channels").alias("_channel")).groupBy("scene_token").agg(
        F.collect_set("_channel").alias("_present")).checkpoint()
    scene_total = present.agg(F.count(F.lit(1))).scalar()
    per_channel = present.select(F.explode("_present").alias("channel")).groupBy("channel").agg(F.count(F.lit(1)).alias("_scenes"))
    usual = per_channel.where(F.col("_scenes") * F.lit(2) >= scene_total).agg(F.collect_list("channel")).scalar()
    return present.select("scene_token", F.sort_array(F.array_except(usual, F.col("_present"))).alias("missing_channels")).withColumn(
        "missing_count", F.size("missing_channels"))


def ghost_rate_by_category(annotations: DataFrame) -> DataFrame:
    """Per category name: annotations, ghost boxes (no lidar and no radar point) and their share."""
    agg = annotations.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("annotations"), count_true(F.col("ghost")).alias("ghosts")
    )
    return agg.withColumn("ghost_ratio", F.col("ghosts") / F.col("annotations"))


def _categories_by_scene(annotations: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Annotations of each category in each scene, kept as a table: the only pass over the facts.

    `scene_token` is null for annotations of samples that don't exist.
    """
    work_folder(annotations.sparkSession)
    per_sample = annotations.groupBy("sample_token", "category_name").agg(F.count(F.lit(1)).alias("n"))
    return per_sample.join(sample_scene, "sample_token", "left").groupBy("category_name", "scene_token").agg(F.sum("n").alias("n")).checkpoint()


def category_frequency(annotations: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Per category: its annotations, their share of all annotations, and the scenes it appears in."""
    found = _categories_by_scene(annotations, sample_scene)
    total = found.agg(F.sum("n")).scalar()
    return found.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.sum("n").alias("annotations"), (F.sum("n") / total).alias("share"), F.count("scene_token").alias("scenes"))


def rarity_weighted_diversity(
    annotations: DataFrame, sample_scene: DataFrame, categories: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Scene diversity where rare categories weigh more than common ones.

    A category's weight is its inverse scene frequency, ln(1 + S / s_c),
    where S is the number of scenes with annotations and s_c those with the
    category.  A scene's score is the weight of the categories it shows as a
    percentage of the weight of all categories seen in the fleet, so a scene
    with every category scores 100 and one with only the most common
    category scores lowest.  The plain distinct-category dimension is
    reported beside it.  `categories` is the (small, bounded) category table,
    used to bound the per-category weights that are broadcast.
    """
    pairs = _categories_by_scene(annotations, sample_scene).where("category_name IS NOT NULL AND scene_token IS NOT NULL")
    scene_total = pairs.select("scene_token").distinct().agg(F.count(F.lit(1))).scalar()
    weights = pairs.groupBy("category_name").agg(F.count(F.lit(1)).alias("_scenes")).select(
        "category_name", F.log(F.lit(1.0) + scene_total / F.col("_scenes")).alias("_weight")
    )
    weight_total = weights.agg(F.sum("_weight")).scalar()
    scored = pairs.join(F.broadcast(weights), "category_name", "inner").groupBy("scene_token").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("_weight").alias("_w")
    )
    return scored.select(
        "scene_token",
        F.col("categories").cast("bigint").alias("categories"),
        (F.col("_w") / weight_total * F.lit(100.0)).alias("rarity_weighted_diversity"),
        F.least(F.col("categories") / F.lit(float(config.total_categories)) * F.lit(100.0), F.lit(100.0)).alias(
            "d5_scene_diversity"
        ),
    )


def radar_quality(key_frames: DataFrame, sample_scene: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scene with radar key frames: radar channels seen, coverage of five, and mean radar spread."""
    radar = key_frames.where(F.col("modality") == "radar")
    per_sample = radar.groupBy("sample_token").agg(
        (F.max("timestamp") - F.min("timestamp")).alias("spread_us"), F.collect_set("channel").alias("channels")
    )
    rolled = roll_up_to_scene(
        per_sample.join(sample_scene, "sample_token", "inner"),
        set_column="channels", sums=("spread_us",), counts=("spread_us",), distinct_name="radar_channels",
    )
    return rolled.select(
        "scene_token",
        F.col("radar_channels").cast("bigint").alias("radar_channels"),
        (F.col("radar_channels") / F.lit(float(config.radar_channels)) * F.lit(100.0)).alias("radar_coverage"),
        (F.col("spread_us") / F.col("spread_us_count") / F.lit(1000.0)).alias("mean_radar_spread_ms"),
    )


def sync_delta_quantiles(key_frames: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the per-sample camera-lidar spread.

    `percentile_approx` merges fixed-size sketches per partition, so the
    whole fleet is summarised without sorting it; rank error is at most
    n / accuracy.
    """
    deltas = sample_spreads(key_frames, config.sync_modalities).select(us_to_ms(F.col("spread_us")).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    agg = deltas.agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return agg.select(
        F.col("samples").cast("bigint").alias("samples"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def kth_smallest_by_key(values: DataFrame, key: str, value: str, targets: DataFrame, buckets: int = 1 << 20) -> DataFrame:
    """Exact k-th smallest integer `value` per `key`, for the ranks in `targets` (key, k).

    `values` holds each value once, with the number `n` of its rows.  Selection by histogram narrowing: each round counts, per key and target,
    the values of the current range in up to `buckets` equal-width buckets (a
    map-side-combined aggregation with at most `buckets` rows per key and
    target, whatever the data size), keeps only the bucket holding the k-th
    value and shifts k by the values below it.  After
    ceil(log_buckets(range)) rounds the range is one value wide.  No group is
    sorted in one task beyond that fixed bucket count, and the per-round state
    (one row per key and target) is tiny.  Columns: key, k, kth.
    """
    spark = values.sparkSession
    ranges = values.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    state = targets.join(ranges, key, "inner").select(key, "k", F.col("k").alias("_k"), "_lo", "_hi")
    schema = f"{key} STRING, k BIGINT, _k BIGINT, _lo BIGINT, _hi BIGINT"
    # The state has one row per key and target rank; it is rebuilt from its collected rows each
    # round so the loop does not grow the plan.
    rows = state.collect()
    while any(r["_lo"] < r["_hi"] for r in rows):
        current = spark.createDataFrame([tuple(r) for r in rows], schema)
        width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + F.lit(1)) / F.lit(buckets))).cast("long")
        current = current.withColumn("_w", width)
        inside = values.join(F.broadcast(current), key, "inner").where(
            (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
        )
        counts = inside.withColumn("_b", F.expr(f"({value} - _lo) div _w")).groupBy(
            key, "k", "_k", "_lo", "_hi", "_w", "_b"
        ).agg(F.sum("n").alias("_n"))
        order = Window.partitionBy(key, "k").orderBy("_b")
        cum = counts.withColumn("_through", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        chosen = cum.where((F.col("_through") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_through")))
        rows = chosen.select(
            key, "k",
            (F.col("_k") - (F.col("_through") - F.col("_n"))).alias("_k"),
            (F.col("_lo") + F.col("_b") * F.col("_w")).alias("_lo"),
            F.least(F.col("_hi"), F.col("_lo") + (F.col("_b") + 1) * F.col("_w") - 1).alias("_hi"),
        ).collect()
    done = spark.createDataFrame([tuple(r) for r in rows], schema)
    return done.select(key, "k", F.col("_lo").alias("kth"))


def median_by_key(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of an integer `value` per `key`; for an even count, the mean of the two middle values.

    The rows are counted once per distinct value; all further steps read that
    table.  Columns: key, lower, upper (the middle values; equal for an odd count).
    """
    work_folder(values.sparkSession)
    values = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n = values.groupBy(key).agg(F.sum("n").alias("_n"))
    targets = n.select(key, F.floor((F.col("_n") + 1) / 2).cast("long").alias("k")).unionByName(
        n.select(key, (F.floor(F.col("_n") / 2) + 1).cast("long").alias("k"))
    ).distinct()
    kth = kth_smallest_by_key(values, key, value, targets)
    ranks = n.select(key, F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
                     (F.floor(F.col("_n") / 2) + 1).cast("long").alias("_k2"))
    joined = ranks.join(kth, key, "inner")
    return joined.groupBy(key).agg(
        F.max(F.when(F.col("k") == F.col("_k1"), F.col("kth"))).alias("lower"),
        F.max(F.when(F.col("k") == F.col("_k2"), F.col("kth"))).alias("upper"),
    )


def median_offset_sync(key_frames: DataFrame) -> DataFrame:
    """Camera-minus-lidar time per camera key frame, corrected by its channel's fleet-wide median.

    A sample's lidar time is its earliest lidar key frame.
    """
    lidar = key_frames.where(F.col("modality") == "lidar").groupBy("sample_token").agg(
        F.min("timestamp").alias("_lidar_ts")
    )
    cameras = key_frames.where(F.col("modality") == "camera").join(lidar, "sample_token", "inner").select(
        "token", "sample_token", "channel", (F.col("timestamp") - F.col("_lidar_ts")).alias("_offset_us")
    )
    # The offsets are read twice, for the medians and for the result: store them once in the checkpoint folder.
    work_folder(key_frames.sparkSession)
    cameras = cameras.checkpoint(eager=True)
    middle = median_by_key(cameras.where(F.col("channel").isNotNull()), "channel", "_offset_us")
    # One row per channel: bounded by the sensor table.
    medians = middle.select(
        "channel", ((us_to_ms(F.col("lower")) + us_to_ms(F.col("upper"))) / F.lit(2.0)).alias("_median_ms")
    )
    offset_ms = us_to_ms(F.col("_offset_us"))
    return cameras.join(F.broadcast(medians), "channel", "left").select(
        "token", "sample_token", "channel", offset_ms.alias("offset_ms"),
        (offset_ms - F.col("_median_ms")).alias("corrected_ms"),
    )


def sweep_sync(records: DataFrame, sample_scene: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each camera record between key frames, the lidar record of its scene that is nearest in time, and their offset.

    `records` are current sensor records of every kind with channel and
    modality.  Of equally near lidar records the earlier one is taken, then the
    one with the smallest token.
    """
    placed = records.join(sample_scene, "sample_token").where("channel IS NOT NULL")
    lidar = placed.where("modality = 'lidar'").groupBy("scene_token", "timestamp").agg(F.min("token").alias("token")).select(
        "scene_token", "timestamp", F.lit(False).alias("sweep"), "token", F.lit(None).cast("string").alias("channel"))
    sweeps = placed.where("modality = 'camera' AND NOT is_key_frame").select(
        "scene_token", "timestamp", F.lit(True).alias("sweep"), "token", "channel")
    mark = F.when(~F.col("sweep"), F.struct("timestamp", "token"))
    # At the same instant the lidar comes first, so it counts as the one before.
    found = with_neighbours(lidar.unionByName(sweeps), "scene_token", "timestamp", ["timestamp", "sweep", "token"], mark).where("sweep")
    gap = lambda side: F.abs(F.col(side)["timestamp"] - F.col("timestamp"))
    nearest = F.when(gap("after") < F.coalesce(gap("before"), F.lit((1 << 63) - 1)), F.col("after")).otherwise(F.col("before"))
    offset = us_to_ms(F.col("timestamp") - F.col("_lidar.timestamp"))
    return found.withColumn("_lidar", nearest).select(
        "token", "scene_token", "channel", F.col("_lidar.token").alias("lidar_token"), offset.alias("offset_ms"),
        (F.abs(offset) <= F.lit(float(config.sync_threshold_ms))).alias("within_threshold"))
