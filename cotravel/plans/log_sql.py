"""DuckDB reference SQL defining the expected results of the sighting log queries."""

from cotravel.plans import common_sql as sql

READ_SIGHTINGS = f"WITH {sql.RAW_LOG} SELECT car_id, road_id, ts FROM log"

READ_SIGHTINGS_TRIM_LAST_CHAR = (
    f"WITH {sql.PADDED_LOG} SELECT car_id, road_id, ts FROM log"
)

READ_SIGHTINGS_STRIP_SPACES = (
    f"WITH {sql.SPACE_STRIPPED_LOG} SELECT car_id, road_id, ts FROM log"
)

TOKEN_COUNTS = """
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(line, ','), ',')) AS token
      FROM log_lines WHERE NOT regexp_full_match(line, ',+'))
GROUP BY token
"""

DATASET_PROFILE = f"""
WITH {sql.TYPED_LOG}
SELECT (SELECT count(*) FROM sightings) AS n_rows,
       (SELECT count(*) FROM sightings) - count(*) AS n_incomplete,
       count(DISTINCT (car_id, road_id, ts)) AS n_distinct, count(DISTINCT car_id) AS n_cars,
       count(DISTINCT road_id) AS n_roads, count(DISTINCT day_no) AS n_days,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM log
"""

DISTINCT_SIGHTINGS = f"""
WITH {sql.TYPED_LOG} SELECT car_id, road_id, ts, count(*) AS n_copies FROM log GROUP BY ALL
"""

CAR_LOOKUP = (
    f"WITH {sql.TYPED_LOG} SELECT car_id, road_id, ts FROM log WHERE car_id = 1"
)

SHARED_ID_SUSPECTS = f"""
WITH {sql.TYPED_LOG}, {sql.MOVES}
SELECT car_id, count(*) AS n_sightings, count(DISTINCT road_id) AS n_roads,
       count(*) FILTER (jumps) AS n_jumps, min(ts) FILTER (jumps) AS first_jump_ts
FROM moves GROUP BY car_id HAVING n_jumps > 0
"""

ROAD_SILENCES = f"""
WITH {sql.TYPED_LOG},
times AS (
    SELECT DISTINCT road_id, unnest([ts, 1690848000, 1693526400]) AS ts
    FROM log WHERE ts >= 1690848000 AND ts < 1693526400)
SELECT road_id, ts AS from_ts, lead(ts) OVER (PARTITION BY road_id ORDER BY ts) AS to_ts,
       to_ts - from_ts AS silent_s
FROM times QUALIFY silent_s >= 14400
"""

ROAD_TIMELINES = f"""
WITH {sql.TYPED_LOG}
SELECT road_id, row_number() OVER w AS pos, ts, car_id,
       TRY_CAST(ts::HUGEINT - lag(ts) OVER w AS BIGINT) AS gap_s
FROM (SELECT DISTINCT * FROM log) WINDOW w AS (PARTITION BY road_id ORDER BY ts, car_id)
"""

ROAD_TRAVEL_TIMES = f"""
WITH {sql.REAL_CARS},
legs AS (
    SELECT from_road, lead(from_road) OVER w AS next_road, lead(ts::HUGEINT) OVER w - ts AS leg_s
    FROM (SELECT car_id, ts, min(road_id) AS from_road FROM real_cars GROUP BY ALL)
    WINDOW w AS (PARTITION BY car_id ORDER BY ts) QUALIFY leg_s < 1500 AND next_road <> from_road)
SELECT from_road, next_road, count(*) AS n_legs, median(leg_s) AS median_s,
       count(*) / sum(count(*)) OVER (PARTITION BY from_road) AS share
FROM legs GROUP BY from_road, next_road
"""

ROAD_DAILY_RANKING = f"""
WITH {sql.TYPED_LOG}
SELECT day_no, road_id, count(*) AS n_sightings,
       row_number() OVER (PARTITION BY day_no ORDER BY count(*) DESC, road_id) AS pos,
       pos <= 6 AS is_busiest, count(*) / sum(count(*)) OVER (PARTITION BY day_no) AS share
FROM log GROUP BY day_no, road_id
"""

CAR_DAILY_COUNTS = f"""
WITH {sql.TYPED_LOG}
SELECT day_no, car_id, count(*) AS n_sightings, count(DISTINCT road_id) AS n_roads,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM log GROUP BY ALL
"""

ROAD_ENCOUNTER_LOAD = f"""
WITH {sql.TYPED_LOG}, {sql.encounter_ctes("log", "least(a.day_no, b.day_no) AS day_no")},
traffic AS (
    SELECT day_no, road_id, count(*) AS n_sightings, max(ahead) AS peak_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY road_id ORDER BY ts::HUGEINT
                                   RANGE BETWEEN CURRENT ROW AND 89 FOLLOWING) AS ahead FROM log)
    GROUP BY ALL),
caused AS (SELECT day_no, road_id, count(*) AS n FROM met GROUP BY ALL)
SELECT day_no, road_id, n_sightings, coalesce(n, 0) AS n_encounters, peak_rows
FROM traffic LEFT JOIN caused USING (day_no, road_id)
"""

BUSIEST_ROADS = f"WITH {sql.PRUNED_LOG} SELECT * FROM pruned_dropped"

DROP_BUSIEST_ROADS = f"WITH {sql.PRUNED_LOG} SELECT * FROM pruned_after_roads"

PRUNE_SIGHTINGS = f"WITH {sql.PRUNED_LOG} SELECT * FROM pruned"

PRUNING_FUNNEL = f"""
WITH {sql.PRUNED_LOG},
steps AS (
    SELECT *, 0 AS step FROM log
    UNION ALL SELECT *, 1 FROM pruned_after_roads UNION ALL SELECT *, 2 FROM pruned),
roads AS (SELECT day_no, list(road_id ORDER BY pos) AS ids FROM pruned_dropped GROUP BY day_no)
SELECT day_no,
       count(*) FILTER (step = 0) AS n_rows, count(DISTINCT car_id) FILTER (step = 0) AS n_cars,
       count(*) FILTER (step = 1) AS n_rows_after_roads,
       count(DISTINCT car_id) FILTER (step = 1) AS n_cars_after_roads,
       count(*) FILTER (step = 2) AS n_rows_kept,
       count(DISTINCT car_id) FILTER (step = 2) AS n_cars_kept, ids AS dropped_roads
FROM steps JOIN roads USING (day_no) GROUP BY ALL
"""
