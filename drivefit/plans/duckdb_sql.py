"""Reference SQL (DuckDB dialect) for the queries whose result can be stated in plain SQL.

Each constant computes what the query of the same name returns, over the raw
tables registered as views under their own names.  They are used by the test
suite as an independent statement of each query's result.  File order is
`row_number() OVER ()` of the plain table scan; the latest export of a token
is the row with the highest such number.
"""

# ---- shared building blocks --------------------------------------------------------------


def _latest(table: str) -> str:
    return (
        f"(SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM {table}) "
        f"QUALIFY row_number() OVER (PARTITION BY token ORDER BY _pos DESC) = 1)"
    )


CUR_SCENE = f"cur_scene AS (SELECT * FROM {_latest('scene')})"
CUR_SAMPLE = f"cur_sample AS (SELECT * FROM {_latest('scene_sample')})"
CUR_SENSOR_RECORDS = f"cur_sd AS (SELECT * FROM {_latest('sample_data')})"
KEY_FRAMES = """kf AS (
  SELECT d.token, d.sample_token, d.timestamp, s.channel, s.modality
  FROM (SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM sample_data)
        WHERE is_key_frame
        QUALIFY row_number() OVER (PARTITION BY token ORDER BY _pos DESC) = 1) d
  LEFT JOIN calibrated_sensor c ON c.token = d.calibrated_sensor_token
  LEFT JOIN sensor s ON s.token = c.sensor_token)"""
ANNOTATIONS = f"""ann AS (
  SELECT a.token, a.sample_token, c.name AS category_name, a.num_lidar_pts, a.num_radar_pts,
         COALESCE(a.num_lidar_pts > 0 OR a.num_radar_pts > 0, false) AS valid,
         COALESCE(a.num_lidar_pts = 0 AND a.num_radar_pts = 0, false) AS ghost
  FROM {_latest('sample_annotation')} a
  LEFT JOIN object_instance i ON i.token = a.instance_token
  LEFT JOIN category c ON c.token = i.category_token)"""
CL_SPREAD = """cl_spread AS (
  SELECT sample_token, max(timestamp) - min(timestamp) AS spread_us
  FROM kf WHERE modality IN ('camera', 'lidar') GROUP BY sample_token)"""
ALL_SPREAD = """all_spread AS (
  SELECT sample_token, max(timestamp) - min(timestamp) AS spread_us FROM kf GROUP BY sample_token)"""
DIMENSION_CTES = ",\n".join([
    CUR_SCENE, CUR_SAMPLE, KEY_FRAMES, ANNOTATIONS, CL_SPREAD,
    """d1 AS (
  SELECT m.scene_token, CAST(count(DISTINCT k.channel) AS DOUBLE) / 12 * 100 AS d1
  FROM kf k JOIN cur_sample m ON m.token = k.sample_token GROUP BY m.scene_token)""",
    """fc AS (
  SELECT m.scene_token, any_value(s.nbr_samples) AS nbr_samples,
         CAST(max(m.timestamp) - min(m.timestamp) AS DOUBLE) / 1000000 AS duration_seconds
  FROM cur_sample m JOIN cur_scene s ON s.token = m.scene_token GROUP BY m.scene_token)""",
    """d2 AS (
  SELECT scene_token,
         CASE WHEN duration_seconds * 2 > 0
              THEN least(CAST(nbr_samples AS DOUBLE) / (duration_seconds * 2) * 100, 100) END AS d2
  FROM fc)""",
    """d3 AS (
  SELECT m.scene_token,
         least(greatest(0, 1 - CAST(sum(p.spread_us) AS DOUBLE) / count(*) / 1000 / 60) * 100, 100) AS d3
  FROM cl_spread p JOIN cur_sample m ON m.token = p.sample_token GROUP BY m.scene_token)""",
    """d45 AS (
  SELECT m.scene_token,
         CAST(count_if(a.valid) AS DOUBLE) / count(*) * (1 - CAST(count_if(a.ghost) AS DOUBLE) / count(*)) * 100 AS d4,
         least(CAST(count(DISTINCT a.category_name) AS DOUBLE) / 23 * 100, 100) AS d5
  FROM ann a JOIN cur_sample m ON m.token = a.sample_token GROUP BY m.scene_token)""",
    """dims AS (
  SELECT d1.scene_token, d1.d1, coalesce(d2.d2, 0) AS d2, coalesce(d3.d3, 0) AS d3,
         coalesce(d45.d4, 0) AS d4, coalesce(d45.d5, 0) AS d5
  FROM d1 LEFT JOIN d2 ON d2.scene_token = d1.scene_token LEFT JOIN d3 ON d3.scene_token = d1.scene_token
          LEFT JOIN d45 ON d45.scene_token = d1.scene_token)""",
    """scores AS (
  SELECT scene_token,
         CAST(printf('%.1f', d1) AS DOUBLE) AS d1_sensor_coverage,
         CAST(printf('%.1f', d2) AS DOUBLE) AS d2_frame_completeness,
         CAST(printf('%.1f', d3) AS DOUBLE) AS d3_timestamp_alignment,
         CAST(printf('%.1f', d4) AS DOUBLE) AS d4_annotation_validity,
         CAST(printf('%.1f', d5) AS DOUBLE) AS d5_scene_diversity,
         CAST(printf('%.1f', d1 * CAST(0.25 AS DOUBLE) + d2 * CAST(0.25 AS DOUBLE) + d3 * CAST(0.2 AS DOUBLE)
                     + d4 * CAST(0.2 AS DOUBLE) + d5 * CAST(0.1 AS DOUBLE)) AS DOUBLE) AS drs_score
  FROM dims)""",
    """labelled AS (
  SELECT s.*, c.name AS scene_name, c.description
  FROM scores s LEFT JOIN cur_scene c ON c.token = s.scene_token)""",
    """banded AS (
  SELECT *, CASE WHEN drs_score >= 90 THEN 'Excellent' WHEN drs_score >= 76 THEN 'Good'
                 WHEN drs_score >= 61 THEN 'Marginal' WHEN drs_score >= 41 THEN 'Needs Repair'
                 ELSE 'Reject' END AS readiness_band,
         row_number() OVER (ORDER BY drs_score DESC, scene_token ASC) AS position
  FROM labelled)""",
])
WITH_DIMENSIONS = "WITH " + DIMENSION_CTES + "\n"
SCORE_COLS = (
    "scene_token, d1_sensor_coverage, d2_frame_completeness, d3_timestamp_alignment, "
    "d4_annotation_validity, d5_scene_diversity, drs_score"
)

# ---- checks ------------------------------------------------------------------------------

FRAME_COMPLETENESS = WITH_DIMENSIONS + """
SELECT scene_token, nbr_samples AS actual_samples, duration_seconds * 2 AS expected_samples, duration_seconds FROM fc"""

TIMESTAMP_ALIGNMENT = WITH_DIMENSIONS + """
SELECT sample_token, CAST(spread_us AS DOUBLE) / 1000 AS sync_delta_ms,
       CAST(spread_us AS DOUBLE) / 1000 <= 60 AS within_threshold FROM cl_spread"""

TIMESTAMP_ALIGNMENT_ALL_SENSORS = "WITH " + ",\n".join([KEY_FRAMES, ALL_SPREAD]) + """
SELECT sample_token, CAST(spread_us AS DOUBLE) / 1000 AS sync_delta_ms,
       CAST(spread_us AS DOUBLE) / 1000 <= 50 AS within_threshold FROM all_spread"""

ANNOTATION_VALIDITY = WITH_DIMENSIONS + """
SELECT m.scene_token, count(*) AS total_annotations, count_if(a.valid) AS valid_annotations,
       count_if(a.ghost) AS ghost_annotations, CAST(count_if(a.ghost) AS DOUBLE) / count(*) AS ghost_ratio
FROM ann a JOIN cur_sample m ON m.token = a.sample_token GROUP BY m.scene_token"""

SYNC_BY_SCENE = WITH_DIMENSIONS + """
SELECT p.sample_token, m.scene_token, CAST(p.spread_us AS DOUBLE) / 1000 AS sync_delta_ms,
       CAST(p.spread_us AS DOUBLE) / 1000 <= 60 AS within_threshold
FROM cl_spread p LEFT JOIN cur_sample m ON m.token = p.sample_token"""

CHANNEL_COUNTS = WITH_DIMENSIONS + """
SELECT channel, any_value(modality) AS modality, count(*) AS key_frames,
       (SELECT count(*) FROM cur_sample) AS samples_total
FROM kf WHERE channel IS NOT NULL GROUP BY channel"""

SYNC_DELTA_PROFILE = "WITH " + ",\n".join([KEY_FRAMES, CL_SPREAD, ALL_SPREAD]) + """
SELECT 'camera_lidar' AS scope, count(spread_us) AS samples, min(spread_us) / 1000.0 AS min_delta_ms,
       CAST(sum(spread_us) AS DOUBLE) / count(spread_us) / 1000 AS mean_delta_ms, max(spread_us) / 1000.0 AS max_delta_ms
FROM cl_spread
UNION ALL
SELECT 'all_sensors', count(spread_us), min(spread_us) / 1000.0,
       CAST(sum(spread_us) AS DOUBLE) / count(spread_us) / 1000, max(spread_us) / 1000.0
FROM all_spread"""

# ---- dimensions and composite ------------------------------------------------------------

D1_SENSOR_COVERAGE = WITH_DIMENSIONS + "SELECT scene_token, d1 AS d1_sensor_coverage FROM d1"
D2_FRAME_COMPLETENESS = WITH_DIMENSIONS + "SELECT scene_token, d2 AS d2_frame_completeness FROM d2"
D3_TIMESTAMP_ALIGNMENT = WITH_DIMENSIONS + "SELECT scene_token, d3 AS d3_timestamp_alignment FROM d3"
D4_ANNOTATION_VALIDITY = WITH_DIMENSIONS + "SELECT scene_token, d4 AS d4_annotation_validity FROM d45"
D5_SCENE_DIVERSITY = WITH_DIMENSIONS + "SELECT scene_token, d5 AS d5_scene_diversity FROM d45"
DRS = WITH_DIMENSIONS + f"SELECT {SCORE_COLS} FROM scores"
DRS_WEIGHTED = WITH_DIMENSIONS + """
SELECT scene_token, CAST(printf('%.1f', d1 * CAST(0.4 AS DOUBLE) + d2 * CAST(0.3 AS DOUBLE) + d3 * CAST(0.1 AS DOUBLE)
                                 + d4 * CAST(0.1 AS DOUBLE) + d5 * CAST(0.1 AS DOUBLE)) AS DOUBLE) AS drs_score
FROM dims"""

D3_PER_SAMPLE_CLAMP = WITH_DIMENSIONS + """
SELECT m.scene_token, CAST(sum(greatest(0, 60000 - p.spread_us)) AS DOUBLE) / count(*) / 60000 * 100 AS d3_per_sample
FROM cl_spread p JOIN cur_sample m ON m.token = p.sample_token GROUP BY m.scene_token"""

D3_RETIRED_ALL_SENSORS = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES, ALL_SPREAD]) + """
SELECT m.scene_token,
       least(greatest(0, 1 - CAST(sum(p.spread_us) AS DOUBLE) / count(*) / 1000 / 50) * 100, 100) AS d3_all_sensors
FROM all_spread p JOIN cur_sample m ON m.token = p.sample_token GROUP BY m.scene_token"""

# ---- reports -------------------------------------------------------------------------------

LABELLED_SCORES = WITH_DIMENSIONS + f"SELECT {SCORE_COLS}, scene_name, description FROM labelled"
RANKED_SCENES = WITH_DIMENSIONS + f"SELECT position, {SCORE_COLS} FROM banded"
READINESS_BAND = WITH_DIMENSIONS + "SELECT scene_token, drs_score, readiness_band FROM banded"
LEADERBOARD = WITH_DIMENSIONS + "SELECT position, scene_name, description, drs_score, readiness_band FROM banded"
ANNOTATION_QUALITY = WITH_DIMENSIONS + """
SELECT position, scene_name, d4_annotation_validity, d5_scene_diversity FROM banded"""
DASHBOARD_REFRESH = WITH_DIMENSIONS + f"""
SELECT position, {SCORE_COLS}, scene_name, description, readiness_band FROM banded"""
SCENE_LOOKUP = WITH_DIMENSIONS + f""",
target AS (SELECT scene_name FROM labelled WHERE scene_name IS NOT NULL GROUP BY scene_name
           ORDER BY count(*) DESC, scene_name ASC LIMIT 1)
SELECT scene_token, scene_name, description, d1_sensor_coverage, d2_frame_completeness, d3_timestamp_alignment,
       d4_annotation_validity, d5_scene_diversity, drs_score
FROM labelled WHERE scene_name = (SELECT scene_name FROM target)
ORDER BY drs_score DESC, scene_token ASC LIMIT 1"""
SUBSCORE_BREAKDOWN = WITH_DIMENSIONS + """
SELECT scene_token, 'Sensor Coverage' AS dimension, d1_sensor_coverage AS score FROM scores
UNION ALL SELECT scene_token, 'Frame Completeness', d2_frame_completeness FROM scores
UNION ALL SELECT scene_token, 'Timestamp Alignment', d3_timestamp_alignment FROM scores
UNION ALL SELECT scene_token, 'Annotation Validity', d4_annotation_validity FROM scores
UNION ALL SELECT scene_token, 'Scene Diversity', d5_scene_diversity FROM scores"""
DATASET_OVERVIEW = WITH_DIMENSIONS + """
SELECT count(*) AS scene_count,
       CAST(printf('%.1f', CAST(sum(CAST(round(drs_score * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10) AS DOUBLE) AS mean_drs,
       min(drs_score) AS min_drs, max(drs_score) AS max_drs,
       CAST(printf('%.1f', max(drs_score) - min(drs_score)) AS DOUBLE) AS spread,
       max(drs_score) - min(drs_score) < 10 AS tight
FROM scores"""
BAND_DISTRIBUTION = WITH_DIMENSIONS + """,
bands(readiness_band, ord) AS (VALUES ('Excellent', 0), ('Good', 1), ('Marginal', 2), ('Needs Repair', 3), ('Reject', 4))
SELECT b.readiness_band, count(x.scene_token) AS scene_count,
       CASE WHEN (SELECT count(*) FROM banded) > 0
            THEN CAST(count(x.scene_token) AS DOUBLE) / (SELECT count(*) FROM banded) END AS share
FROM bands b LEFT JOIN banded x ON x.readiness_band = b.readiness_band
GROUP BY b.readiness_band, b.ord"""
DIMENSION_RANGES = WITH_DIMENSIONS + """,
long_scores AS (
  SELECT 'Sensor Coverage' AS dimension, d1_sensor_coverage AS v FROM scores
  UNION ALL SELECT 'Frame Completeness', d2_frame_completeness FROM scores
  UNION ALL SELECT 'Timestamp Alignment', d3_timestamp_alignment FROM scores
  UNION ALL SELECT 'Annotation Validity', d4_annotation_validity FROM scores
  UNION ALL SELECT 'Scene Diversity', d5_scene_diversity FROM scores
  UNION ALL SELECT 'DRS', drs_score FROM scores),
labels(dimension) AS (VALUES ('Sensor Coverage'), ('Frame Completeness'), ('Timestamp Alignment'),
                             ('Annotation Validity'), ('Scene Diversity'), ('DRS'))
SELECT l.dimension, count(s.v) AS scene_count, min(s.v) AS min_score,
       CAST(sum(CAST(round(s.v * 10) AS BIGINT)) AS DOUBLE) / count(s.v) / 10 AS mean_score, max(s.v) AS max_score
FROM labels l LEFT JOIN long_scores s ON s.dimension = l.dimension GROUP BY l.dimension"""
WEAKEST_DIMENSION = WITH_DIMENSIONS + """
SELECT scene_token,
       CASE least(d1_sensor_coverage, d2_frame_completeness, d3_timestamp_alignment, d4_annotation_validity, d5_scene_diversity)
            WHEN d1_sensor_coverage THEN 'Sensor Coverage' WHEN d2_frame_completeness THEN 'Frame Completeness'
            WHEN d3_timestamp_alignment THEN 'Timestamp Alignment' WHEN d4_annotation_validity THEN 'Annotation Validity'
            ELSE 'Scene Diversity' END AS weakest_dimension,
       least(d1_sensor_coverage, d2_frame_completeness, d3_timestamp_alignment, d4_annotation_validity, d5_scene_diversity) AS weakest_score,
       drs_score
FROM scores"""
SCORES_BY_LOG = WITH_DIMENSIONS + """
SELECT c.log_token, count(*) AS scene_count,
       CAST(printf('%.1f', CAST(sum(CAST(round(s.drs_score * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10) AS DOUBLE) AS mean_drs,
       min(s.drs_score) AS min_drs, max(s.drs_score) AS max_drs, count_if(s.drs_score < 41) AS reject_count
FROM scores s JOIN cur_scene c ON c.token = s.scene_token GROUP BY c.log_token"""

# ---- audits and fleet analyses -----------------------------------------------------------

RAW_TABLE_SCAN = """
SELECT 'scene' AS table_name, count(*) AS row_count FROM scene
UNION ALL SELECT 'scene_sample', count(*) FROM scene_sample
UNION ALL SELECT 'sample_data', count(*) FROM sample_data
UNION ALL SELECT 'calibrated_sensor', count(*) FROM calibrated_sensor
UNION ALL SELECT 'sensor', count(*) FROM sensor
UNION ALL SELECT 'sample_annotation', count(*) FROM sample_annotation
UNION ALL SELECT 'object_instance', count(*) FROM object_instance
UNION ALL SELECT 'category', count(*) FROM category"""


def _repeats(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(DISTINCT token) FROM {table}) AS distinct_tokens,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT token FROM (SELECT DISTINCT * FROM {table}) GROUP BY token HAVING count(*) >= 2))
         AS conflicting_tokens"""


REPEATED_TOKENS = "\nUNION ALL\n".join(_repeats(t) for t in (
    "scene", "scene_sample", "sample_data", "calibrated_sensor", "sensor", "sample_annotation",
    "object_instance", "category",
))


def _dangling(child: str, column: str, parent: str) -> str:
    kf = "coalesce(c.is_key_frame, false)" if child == "sample_data" else "false"
    return f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS dangling_rows, coalesce(count_if({kf}), 0) AS dangling_key_frames
FROM {_latest(child)} c
WHERE c.{column} IS NOT NULL AND c.{column} <> ''
  AND NOT EXISTS (SELECT 1 FROM {_latest(parent)} p WHERE p.token = c.{column})"""


DANGLING_REFERENCES = "\nUNION ALL\n".join(_dangling(*r) for r in (
    ("sample_data", "sample_token", "scene_sample"),
    ("sample_data", "calibrated_sensor_token", "calibrated_sensor"),
    ("scene_sample", "scene_token", "scene"),
    ("scene_sample", "prev", "scene_sample"),
    ("scene_sample", "next", "scene_sample"),
    ("scene", "first_sample_token", "scene_sample"),
    ("scene", "last_sample_token", "scene_sample"),
    ("sample_annotation", "sample_token", "scene_sample"),
    ("sample_annotation", "instance_token", "object_instance"),
    ("object_instance", "category_token", "category"),
    ("object_instance", "first_annotation_token", "sample_annotation"),
    ("object_instance", "last_annotation_token", "sample_annotation"),
    ("calibrated_sensor", "sensor_token", "sensor"),
))

DECLARED_VS_ACTUAL_SAMPLES = "WITH " + ",\n".join([CUR_SCENE, CUR_SAMPLE]) + """
SELECT s.token AS scene_token, s.nbr_samples AS declared_samples,
       (SELECT count(*) FROM cur_sample m WHERE m.scene_token = s.token) AS present_samples,
       CAST(s.nbr_samples AS BIGINT) - (SELECT count(*) FROM cur_sample m WHERE m.scene_token = s.token) AS difference
FROM cur_scene s"""

SAMPLE_GAPS = "WITH " + CUR_SAMPLE + """,
gaps AS (SELECT scene_token, timestamp - lag(timestamp) OVER (PARTITION BY scene_token ORDER BY timestamp) AS gap
         FROM cur_sample)
SELECT scene_token, count(*) AS samples, CAST(max(gap) AS DOUBLE) / 1000 AS max_gap_ms,
       count_if(gap > 750000) AS long_gaps
FROM gaps GROUP BY scene_token HAVING count(*) >= 2"""

UNSCORED_SCENES = "WITH " + ",\n".join([CUR_SCENE, CUR_SAMPLE, CUR_SENSOR_RECORDS, KEY_FRAMES]) + """,
cands AS (SELECT token AS scene_token FROM cur_scene UNION SELECT scene_token FROM cur_sample),
reached AS (SELECT DISTINCT m.scene_token FROM kf k JOIN cur_sample m ON m.token = k.sample_token)
SELECT c.scene_token,
       EXISTS (SELECT 1 FROM cur_scene s WHERE s.token = c.scene_token) AS has_scene_row,
       (SELECT count(*) FROM cur_sample m WHERE m.scene_token = c.scene_token) AS sample_rows,
       (SELECT count(*) FROM cur_sd d JOIN cur_sample m ON m.token = d.sample_token
         WHERE m.scene_token = c.scene_token AND NOT coalesce(d.is_key_frame, false)) AS sweep_rows
FROM cands c WHERE c.scene_token NOT IN (SELECT scene_token FROM reached)"""

CHANNEL_OFFSET_PROFILE = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES]) + """
SELECT k.channel, any_value(k.modality) AS modality, count(*) AS key_frames,
       min(k.timestamp - m.timestamp) / 1000.0 AS min_offset_ms,
       CAST(sum(k.timestamp - m.timestamp) AS DOUBLE) / count(*) / 1000 AS mean_offset_ms,
       max(k.timestamp - m.timestamp) / 1000.0 AS max_offset_ms
FROM kf k JOIN cur_sample m ON m.token = k.sample_token WHERE k.channel IS NOT NULL GROUP BY k.channel"""

SYNC_PASS_RATE_BY_SCENE = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES, CL_SPREAD]) + """
SELECT m.scene_token, count(*) AS samples_checked, count_if(p.spread_us <= 60000) AS samples_within,
       CAST(count_if(p.spread_us <= 60000) AS DOUBLE) / count(*) AS pass_rate
FROM cl_spread p JOIN cur_sample m ON m.token = p.sample_token GROUP BY m.scene_token"""

CHANNEL_COUNTS_BY_SCENE = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES]) + """,
totals AS (SELECT scene_token, count(*) AS scene_samples FROM cur_sample GROUP BY scene_token)
SELECT m.scene_token, k.channel, count(*) AS key_frames, count(DISTINCT k.sample_token) AS samples_with_channel,
       any_value(t.scene_samples) AS scene_samples,
       CAST(count(DISTINCT k.sample_token) AS DOUBLE) / any_value(t.scene_samples) AS coverage
FROM kf k JOIN cur_sample m ON m.token = k.sample_token JOIN totals t ON t.scene_token = m.scene_token
WHERE k.channel IS NOT NULL GROUP BY m.scene_token, k.channel"""

MISSING_CHANNELS_BY_SCENE = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES]) + """,
ks AS (SELECT DISTINCT m.scene_token FROM kf k JOIN cur_sample m ON m.token = k.sample_token),
pairs AS (SELECT DISTINCT m.scene_token, k.channel FROM kf k JOIN cur_sample m ON m.token = k.sample_token
          WHERE k.channel IS NOT NULL),
usual AS (SELECT channel FROM pairs GROUP BY channel HAVING count(*) * 2 >= (SELECT count(*) FROM ks))
SELECT s.scene_token,
       coalesce((SELECT list(u.channel ORDER BY u.channel) FROM usual u
                 WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.scene_token = s.scene_token AND p.channel = u.channel)),
                []::VARCHAR[]) AS missing_channels,
       CAST((SELECT count(*) FROM usual u
             WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.scene_token = s.scene_token AND p.channel = u.channel))
            AS INTEGER) AS missing_count
FROM ks s"""

GHOST_RATE_BY_CATEGORY = "WITH " + ANNOTATIONS + """
SELECT category_name, count(*) AS annotations, count_if(ghost) AS ghosts,
       CAST(count_if(ghost) AS DOUBLE) / count(*) AS ghost_ratio
FROM ann WHERE category_name IS NOT NULL GROUP BY category_name"""

CATEGORY_FREQUENCY = "WITH " + ",\n".join([CUR_SAMPLE, ANNOTATIONS]) + """
SELECT a.category_name, count(*) AS annotations, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ann) AS share,
       count(DISTINCT m.scene_token) AS scenes
FROM ann a LEFT JOIN cur_sample m ON m.token = a.sample_token
WHERE a.category_name IS NOT NULL GROUP BY a.category_name"""

RADAR_QUALITY = "WITH " + ",\n".join([CUR_SAMPLE, KEY_FRAMES]) + """,
radar AS (SELECT k.*, m.scene_token FROM kf k JOIN cur_sample m ON m.token = k.sample_token WHERE k.modality = 'radar'),
per_sample AS (SELECT scene_token, sample_token, max(timestamp) - min(timestamp) AS spread FROM radar
               GROUP BY scene_token, sample_token)
SELECT r.scene_token, count(DISTINCT r.channel) AS radar_channels,
       CAST(count(DISTINCT r.channel) AS DOUBLE) / 5 * 100 AS radar_coverage,
       (SELECT CAST(sum(p.spread) AS DOUBLE) / count(*) / 1000 FROM per_sample p WHERE p.scene_token = r.scene_token)
         AS mean_radar_spread_ms
FROM radar r GROUP BY r.scene_token"""

MEDIAN_OFFSET_SYNC = "WITH " + KEY_FRAMES + """,
lidar AS (SELECT sample_token, min(timestamp) AS lidar_ts FROM kf WHERE modality = 'lidar' GROUP BY sample_token),
cams AS (SELECT k.token, k.sample_token, k.channel, CAST(k.timestamp - l.lidar_ts AS DOUBLE) / 1000 AS offset_ms
         FROM kf k JOIN lidar l ON l.sample_token = k.sample_token WHERE k.modality = 'camera'),
med AS (SELECT channel, median(offset_ms) AS m FROM cams WHERE channel IS NOT NULL GROUP BY channel)
SELECT c.token, c.sample_token, c.channel, c.offset_ms, c.offset_ms - med.m AS corrected_ms
FROM cams c LEFT JOIN med ON med.channel = c.channel"""

# ---- flattening and storing ----------------------------------------------------------------

FLATTEN_SCENES = """SELECT token, name, description, nbr_samples, log_token, first_sample_token, last_sample_token
FROM scene"""
FLATTEN_SAMPLES = "SELECT token, scene_token, timestamp, prev, next FROM scene_sample"
KEYFRAME_FILTER = """SELECT token, sample_token, calibrated_sensor_token, timestamp, is_key_frame, ego_pose_token, filename
FROM sample_data WHERE is_key_frame"""
ANNOTATION_VALID_FLAG = """SELECT token, num_lidar_pts, num_radar_pts, (num_lidar_pts > 0) OR (num_radar_pts > 0) AS valid_flag
FROM sample_annotation"""
FLATTEN_SENSOR_DATA = """SELECT d.token, d.sample_token, s.channel, s.modality, d.timestamp, d.is_key_frame,
       d.ego_pose_token, d.filename
FROM sample_data d JOIN calibrated_sensor c ON c.token = d.calibrated_sensor_token JOIN sensor s ON s.token = c.sensor_token
WHERE d.is_key_frame"""
FLATTEN_ANNOTATIONS = """SELECT a.token, a.sample_token, a.instance_token, c.name AS category_name, a.num_lidar_pts,
       a.num_radar_pts, (a.num_lidar_pts > 0) OR (a.num_radar_pts > 0) AS valid_flag, a.visibility_token
FROM sample_annotation a JOIN object_instance i ON i.token = a.instance_token JOIN category c ON c.token = i.category_token"""
UPSERT_SCENES = f"""SELECT token, name, description, nbr_samples, log_token, first_sample_token, last_sample_token
FROM {_latest('scene')}"""
UPSERT_SAMPLES = f"SELECT token, scene_token, timestamp, prev, next FROM {_latest('scene_sample')}"
UPSERT_SENSOR_DATA = """SELECT d.token, d.sample_token, s.channel, s.modality, d.timestamp, d.is_key_frame,
       d.ego_pose_token, d.filename
FROM (SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER () AS _pos FROM sample_data) WHERE is_key_frame
      QUALIFY row_number() OVER (PARTITION BY token ORDER BY _pos DESC) = 1) d
JOIN calibrated_sensor c ON c.token = d.calibrated_sensor_token JOIN sensor s ON s.token = c.sensor_token"""
UPSERT_ANNOTATIONS = f"""SELECT a.token, a.sample_token, a.instance_token, c.name AS category_name, a.num_lidar_pts,
       a.num_radar_pts, (a.num_lidar_pts > 0) OR (a.num_radar_pts > 0) AS valid_flag, a.visibility_token
FROM {_latest('sample_annotation')} a JOIN object_instance i ON i.token = a.instance_token
JOIN category c ON c.token = i.category_token"""
LOAD_ALL = """
SELECT 'scenes' AS table_name, (SELECT count(*) FROM scene) AS batch_rows,
       (SELECT count(DISTINCT token) FROM scene) AS stored_rows
UNION ALL SELECT 'samples', (SELECT count(*) FROM scene_sample), (SELECT count(DISTINCT token) FROM scene_sample)
UNION ALL SELECT 'sensor_data', (SELECT count(*) FROM sample_data WHERE is_key_frame),
                 (SELECT count(DISTINCT token) FROM sample_data WHERE is_key_frame)
UNION ALL SELECT 'annotations', (SELECT count(*) FROM sample_annotation), (SELECT count(DISTINCT token) FROM sample_annotation)"""
READINESS_RUN = DRS

# Query name -> reference SQL, for the queries that have one.
BY_QUERY: dict[str, str] = {
    "frame_completeness": FRAME_COMPLETENESS,
    "timestamp_alignment": TIMESTAMP_ALIGNMENT,
    "timestamp_alignment_all_sensors": TIMESTAMP_ALIGNMENT_ALL_SENSORS,
    "annotation_validity": ANNOTATION_VALIDITY,
    "sync_by_scene": SYNC_BY_SCENE,
    "channel_counts": CHANNEL_COUNTS,
    "sync_delta_profile": SYNC_DELTA_PROFILE,
    "d1_sensor_coverage": D1_SENSOR_COVERAGE,
    "d2_frame_completeness": D2_FRAME_COMPLETENESS,
    "d3_timestamp_alignment": D3_TIMESTAMP_ALIGNMENT,
    "d4_annotation_validity": D4_ANNOTATION_VALIDITY,
    "d5_scene_diversity": D5_SCENE_DIVERSITY,
    "d3_per_sample_clamp": D3_PER_SAMPLE_CLAMP,
    "d3_retired_all_sensors": D3_RETIRED_ALL_SENSORS,
    "raw_table_scan": RAW_TABLE_SCAN,
    "repeated_tokens": REPEATED_TOKENS,
    "dangling_references": DANGLING_REFERENCES,
    "declared_vs_actual_samples": DECLARED_VS_ACTUAL_SAMPLES,
    "sample_gaps": SAMPLE_GAPS,
    "unscored_scenes": UNSCORED_SCENES,
    "channel_offset_profile": CHANNEL_OFFSET_PROFILE,
    "sync_pass_rate_by_scene": SYNC_PASS_RATE_BY_SCENE,
    "channel_counts_by_scene": CHANNEL_COUNTS_BY_SCENE,
    "missing_channels_by_scene": MISSING_CHANNELS_BY_SCENE,
    "ghost_rate_by_category": GHOST_RATE_BY_CATEGORY,
    "category_frequency": CATEGORY_FREQUENCY,
    "radar_quality": RADAR_QUALITY,
    "median_offset_sync": MEDIAN_OFFSET_SYNC,
    "flatten_scenes": FLATTEN_SCENES,
    "flatten_samples": FLATTEN_SAMPLES,
    "keyframe_filter": KEYFRAME_FILTER,
    "annotation_valid_flag": ANNOTATION_VALID_FLAG,
    "flatten_sensor_data": FLATTEN_SENSOR_DATA,
    "flatten_annotations": FLATTEN_ANNOTATIONS,
}

# The chain walk as a recursive query: one row per visited sample, stopping before a revisit.
SAMPLE_CHAIN_WALK = "WITH RECURSIVE " + ",\n".join([CUR_SCENE, CUR_SAMPLE]) + """,
walk(scene_token, node, step, path) AS (
  SELECT s.token, m.token, 0, [m.token]
  FROM cur_scene s JOIN cur_sample m ON m.token = s.first_sample_token
  UNION ALL
  SELECT w.scene_token, n.token, w.step + 1, list_append(w.path, n.token)
  FROM walk w JOIN cur_sample c ON c.token = w.node JOIN cur_sample n ON n.token = c.next
  WHERE c.next <> '' AND NOT list_contains(w.path, n.token)),
summary AS (
  SELECT w.scene_token, count(*) AS chain_length, arg_max(w.node, w.step) AS last_node,
         count_if(m.scene_token IS DISTINCT FROM w.scene_token) AS foreign_samples
  FROM walk w JOIN cur_sample m ON m.token = w.node GROUP BY w.scene_token)
SELECT s.token AS scene_token, coalesce(x.chain_length, 0) AS chain_length,
       coalesce(x.last_node = s.last_sample_token, false) AS reaches_last,
       coalesce(x.foreign_samples, 0) AS foreign_samples, s.nbr_samples AS declared_samples
FROM cur_scene s LEFT JOIN summary x ON x.scene_token = s.token"""
BY_QUERY["sample_chain_walk"] = SAMPLE_CHAIN_WALK

LOG_SYNC_DRIFT = "WITH " + ",\n".join([CUR_SCENE, CUR_SAMPLE, KEY_FRAMES]) + """,
lidar AS (SELECT sample_token, min(timestamp) AS instant FROM kf WHERE modality = 'lidar' GROUP BY sample_token),
points AS (
  SELECT s.log_token, k.channel, l.instant, k.timestamp - l.instant AS gap, min(l.instant) OVER (PARTITION BY s.log_token) AS start
  FROM kf k JOIN lidar l ON l.sample_token = k.sample_token JOIN cur_sample m ON m.token = k.sample_token
  JOIN cur_scene s ON s.token = m.scene_token
  WHERE k.modality = 'camera' AND s.log_token IS NOT NULL AND l.instant IS NOT NULL)
SELECT log_token, channel, count(*) AS key_frames, (max(instant) - min(instant)) / 1e6 AS span_seconds,
       sum(gap) / count(*) / 1000 AS mean_offset_ms,
       CASE WHEN max(instant) > min(instant) THEN regr_slope(gap / 1e3, (instant - start) / 3.6e9) END AS drift_ms_per_hour
FROM points GROUP BY log_token, channel"""
BY_QUERY["log_sync_drift"] = LOG_SYNC_DRIFT

OBJECT_TRACK_EVIDENCE = "WITH " + ",\n".join([CUR_SAMPLE, ANNOTATIONS.replace("a.sample_token,", "a.sample_token, a.instance_token,")]) + """,
numbered AS (
  SELECT token, scene_token, row_number() OVER (PARTITION BY scene_token ORDER BY timestamp, token) AS place FROM cur_sample),
seen AS (
  SELECT a.instance_token, n.scene_token, n.place, any_value(a.category_name) AS category_name, bool_or(a.valid) AS confirmed
  FROM ann a JOIN numbered n ON n.token = a.sample_token GROUP BY ALL),
tracks AS (
  SELECT instance_token, scene_token, any_value(category_name) AS category_name, min(place) AS first, max(place) AS last,
         count(*) AS labelled, count_if(confirmed) AS confirmed
  FROM seen GROUP BY ALL),
marks AS (
  SELECT instance_token, scene_token, place FROM seen WHERE confirmed
  UNION ALL SELECT instance_token, scene_token, first - 1 FROM tracks
  UNION ALL SELECT instance_token, scene_token, last + 1 FROM tracks),
runs AS (SELECT instance_token, scene_token, place - lag(place) OVER (PARTITION BY instance_token, scene_token ORDER BY place) - 1 AS run FROM marks),
longest AS (SELECT instance_token, scene_token, max(run) AS run FROM runs GROUP BY ALL)
SELECT t.instance_token, t.scene_token, t.category_name, t.last - t.first + 1 AS span_samples, t.labelled AS labelled_samples,
       t.confirmed AS confirmed_samples, l.run AS longest_unconfirmed_run
FROM tracks t JOIN longest l ON l.instance_token IS NOT DISTINCT FROM t.instance_token AND l.scene_token IS NOT DISTINCT FROM t.scene_token"""
BY_QUERY["object_track_evidence"] = OBJECT_TRACK_EVIDENCE


def _score_under(name: str, threshold: int, channels: int, rate: int) -> str:
    """The readiness scores under one setting."""
    dims = DIMENSION_CTES.replace("/ 12 * 100", f"/ {channels} * 100").replace("/ 1000 / 60)", f"/ 1000 / {threshold})").replace(
        "duration_seconds * 2", f"duration_seconds * {rate}")
    return f"SELECT '{name}' AS setting, scene_token, drs_score FROM (WITH {dims} SELECT * FROM scores)"


SETTINGS = (("default", 60, 12, 2), ("sync_50", 50, 12, 2), ("channels_13", 60, 13, 2), ("rate_1", 60, 12, 1))
SETTINGS_COMPARISON = "WITH every AS (" + " UNION ALL ".join(_score_under(*s) for s in SETTINGS) + """),
banded AS (
  SELECT *, CASE WHEN drs_score >= 90 THEN 'Excellent' WHEN drs_score >= 76 THEN 'Good' WHEN drs_score >= 61 THEN 'Marginal'
                 WHEN drs_score >= 41 THEN 'Needs Repair' ELSE 'Reject' END AS band FROM every)
SELECT b.setting, b.scene_token, b.drs_score, b.band AS readiness_band, round(b.drs_score - f.drs_score, 1) AS drs_change,
       b.band <> f.band AS band_changed
FROM banded b JOIN banded f ON f.scene_token = b.scene_token AND f.setting = 'default'"""
BY_QUERY["settings_comparison"] = SETTINGS_COMPARISON


def _delivered(table: str, later: str) -> str:
    """The current rows of a table after all later deliveries."""
    return f"""(SELECT * EXCLUDE (load_no, _pos) FROM (
      SELECT *, 0 AS load_no, row_number() OVER () AS _pos FROM {table}
      UNION ALL BY NAME SELECT *, row_number() OVER () AS _pos FROM {later})
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY load_no DESC, _pos DESC) = 1)"""


SAMPLE_CHAIN_LOOPS = f"""WITH RECURSIVE cur_scene AS {_delivered('scene', 'reload_scene')},
cur_sample AS {_delivered('scene_sample', 'reload_sample')},
walk(scene_token, node, step, path) AS (
  SELECT s.token, m.token, 1, [m.token] FROM cur_scene s JOIN cur_sample m ON m.token = s.first_sample_token
  UNION ALL
  SELECT w.scene_token, n.token, w.step + 1, list_append(w.path, n.token)
  FROM walk w JOIN cur_sample c ON c.token = w.node JOIN cur_sample n ON n.token = c.next
  WHERE NOT list_contains(w.path, n.token)),
ends AS (SELECT scene_token, max(step) AS steps, arg_max(node, step) AS last_node, arg_max(path, step) AS path FROM walk GROUP BY scene_token),
found AS (
  SELECT s.token AS scene_token, s.last_sample_token, e.*  EXCLUDE (scene_token), list_position(e.path, c.next) AS back
  FROM cur_scene s LEFT JOIN ends e ON e.scene_token = s.token LEFT JOIN cur_sample c ON c.token = e.last_node)
SELECT scene_token, coalesce(steps, 0) AS visited_samples,
       CASE WHEN back > 0 THEN 'loop' WHEN last_node = last_sample_token THEN 'complete' ELSE 'truncated' END AS ending,
       CASE WHEN back > 0 THEN path[back] END AS loop_start, CASE WHEN back > 0 THEN steps - back + 1 ELSE 0 END AS loop_samples
FROM found"""
BY_QUERY["sample_chain_loops"] = SAMPLE_CHAIN_LOOPS

BROKEN_REFERENCES = f"""WITH {CUR_SAMPLE},
kf AS (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM sample_data) WHERE is_key_frame
       QUALIFY row_number() OVER (PARTITION BY token ORDER BY _pos DESC) = 1),
ann AS (SELECT * FROM {_latest('sample_annotation')})
SELECT 'sample_data' AS table_name, token, 'unknown_sample' AS fault, sample_token AS missing_token FROM kf
WHERE NOT EXISTS (FROM cur_sample m WHERE m.token = kf.sample_token)
UNION ALL
SELECT 'sample_annotation', token, 'unknown_sample', sample_token FROM ann WHERE NOT EXISTS (FROM cur_sample m WHERE m.token = ann.sample_token)
UNION ALL
SELECT 'sample_data', kf.token, 'unknown_calibration', CASE WHEN c.token IS NULL THEN kf.calibrated_sensor_token ELSE c.sensor_token END
FROM kf LEFT JOIN calibrated_sensor c ON c.token = kf.calibrated_sensor_token LEFT JOIN sensor s ON s.token = c.sensor_token WHERE s.token IS NULL
UNION ALL
SELECT 'sample_annotation', ann.token, 'unknown_object', CASE WHEN o.token IS NULL THEN ann.instance_token ELSE o.category_token END
FROM ann LEFT JOIN object_instance o ON o.token = ann.instance_token LEFT JOIN category c ON c.token = o.category_token WHERE c.token IS NULL"""

NEAREST_LIDAR = f"""WITH {CUR_SAMPLE}, {CUR_SENSOR_RECORDS},
records AS (SELECT d.token, d.timestamp, d.is_key_frame, m.scene_token, s.channel, s.modality FROM cur_sd d
            JOIN cur_sample m ON m.token = d.sample_token JOIN calibrated_sensor c ON c.token = d.calibrated_sensor_token
            JOIN sensor s ON s.token = c.sensor_token),
pairs AS (SELECT r.token, r.scene_token, r.channel, l.token AS lidar_token, r.timestamp - l.timestamp AS gap
          FROM records r LEFT JOIN records l ON l.scene_token = r.scene_token AND l.modality = 'lidar'
          WHERE r.modality = 'camera' AND r.is_key_frame = false
          QUALIFY row_number() OVER (PARTITION BY r.token ORDER BY abs(r.timestamp - l.timestamp), l.timestamp, l.token) = 1)
SELECT token, scene_token, channel, lidar_token, CAST(gap AS DOUBLE) / 1000 AS offset_ms, abs(CAST(gap AS DOUBLE) / 1000) <= 60 FROM pairs"""
BY_QUERY["sweep_sync"] = NEAREST_LIDAR

SPREADS_BY_LEVEL = "WITH " + ",\n".join([CUR_SCENE, CUR_SAMPLE, KEY_FRAMES, ANNOTATIONS, CL_SPREAD]) + """,
placed AS (SELECT m.token AS sample_token, l.level, l.token FROM cur_sample m LEFT JOIN cur_scene s ON s.token = m.scene_token,
       LATERAL (VALUES ('scene', m.scene_token), ('log', s.log_token), ('fleet', '')) l(level, token) WHERE l.token IS NOT NULL),
channels AS (SELECT a.level, a.token, count(DISTINCT k.channel) AS n FROM placed a JOIN kf k USING (sample_token) GROUP BY ALL),
categories AS (SELECT a.level, a.token, count(DISTINCT n.category_name) AS n FROM placed a JOIN ann n USING (sample_token) GROUP BY ALL),
spreads AS (SELECT level, token, list(spread_us) AS spreads FROM placed JOIN cl_spread USING (sample_token) GROUP BY ALL)
SELECT level, token, count(*), coalesce(any_value(c.n), 0), coalesce(any_value(g.n), 0), any_value(s.spreads)
FROM placed LEFT JOIN channels c USING (level, token) LEFT JOIN categories g USING (level, token) LEFT JOIN spreads s USING (level, token)
GROUP BY level, token"""

ALL_REPAIRS = f"""WITH cur_scene AS {_delivered('scene', 'reload_scene')}, cur_sample AS {_delivered('scene_sample', 'reload_sample')},
ends AS (SELECT scene_token, count(*) AS n, count(DISTINCT timestamp) = count(*) AS certain,
                arg_min(token, timestamp) AS first, arg_max(token, timestamp) AS last FROM cur_sample GROUP BY scene_token),
links AS (SELECT m.token, m.prev, m.next, e.certain, coalesce(lag(m.token) OVER w, '') AS before, coalesce(lead(m.token) OVER w, '') AS after
          FROM cur_sample m JOIN ends e USING (scene_token) WINDOW w AS (PARTITION BY m.scene_token ORDER BY m.timestamp)),
headed AS (SELECT s.*, e.* FROM cur_scene s JOIN ends e ON e.scene_token = s.token)
SELECT 'scene_sample', token, 'prev', prev, before FROM links WHERE certain AND prev IS DISTINCT FROM before
UNION ALL SELECT 'scene_sample', token, 'next', next, after FROM links WHERE certain AND next IS DISTINCT FROM after
UNION ALL SELECT 'scene', token, 'nbr_samples', CAST(nbr_samples AS VARCHAR), CAST(n AS VARCHAR) FROM headed WHERE nbr_samples IS DISTINCT FROM n
UNION ALL SELECT 'scene', token, 'first_sample_token', first_sample_token, first FROM headed WHERE certain AND first_sample_token IS DISTINCT FROM first
UNION ALL SELECT 'scene', token, 'last_sample_token', last_sample_token, last FROM headed WHERE certain AND last_sample_token IS DISTINCT FROM last"""
