"""DuckDB reference SQL defining the expected final state of each streaming job."""

from cotravel.plans import common_sql as sql

STREAM_LOG_INGEST = f"""
WITH {sql.RAW_LOG}
SELECT day_no, count(*) AS n_rows, count(DISTINCT car_id) AS n_cars,
       count(DISTINCT road_id) AS n_roads, min(ts) AS min_ts, max(ts) AS max_ts
FROM log GROUP BY day_no
"""

STREAM_DELAY_MONITOR = f"""
WITH delays AS (
    SELECT {sql.floor_div("received_ts", 3600)} * 3600 AS hour_ts,
           CASE WHEN car_id IS NOT NULL AND road_id IS NOT NULL
                THEN received_ts::HUGEINT - ts END AS delay
    FROM sighting_feed)
SELECT hour_ts, count(*) FILTER (delay IS NULL) AS n_incomplete,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay BETWEEN 0 AND 3600) AS n_on_time,
       count(*) FILTER (delay > 3600) AS n_late, max(TRY_CAST(delay AS BIGINT)) AS max_delay_s
FROM delays GROUP BY hour_ts
"""

STREAM_DISTINCT_SIGHTINGS = f"""
WITH {sql.ON_TIME_FEED}
SELECT car_id, road_id, ts, min(received_ts) AS first_received_ts FROM log GROUP BY ALL
"""

STREAM_BUSIEST_ROADS = (
    f"WITH {sql.ON_TIME_FEED}, {sql.pruned()} SELECT * FROM pruned_dropped"
)

STREAM_DAILY_PRUNE = f"""
WITH {sql.ON_TIME_FEED}, {sql.pruned()} SELECT delivery_id, day_no, car_id, road_id, ts FROM pruned
"""

STREAM_COMPANION_PAIRS = f"""
WITH {sql.ON_TIME_FEED}, {sql.encounter_ctes("log", "greatest(a.received_ts, b.received_ts) AS known_ts")}
SELECT car_id1, car_id2, count(*) AS repeat_num, list(known_ts ORDER BY known_ts)[21] AS alert_ts
FROM met GROUP BY ALL HAVING count(*) > 20
"""

STREAM_ROAD_SESSIONS = f"""
WITH {sql.ON_TIME_FEED}, {sql.baskets("log")}
SELECT road_id, start_ts, end_ts, n_sightings, n_cars FROM sessions WHERE n_sightings >= 2
"""

STREAM_FREQUENT_CARS = f"""
WITH {sql.ON_TIME_FEED}, {sql.baskets("log")} SELECT * FROM supports WHERE support >= 5
"""

STREAM_CONVOYS = f"""
WITH RECURSIVE {sql.ON_TIME_FEED}, {sql.encounter_ctes("log")}, {sql.convoys("companions")}
SELECT * FROM convoys
"""

STREAM_WATCHLIST_ALERTS = f"""
WITH watched AS (WITH {sql.PRUNED_LOG}, {sql.encounter_ctes("pruned")} FROM companions),
{sql.ON_TIME_FEED},
firsts AS (SELECT car_id, road_id, ts, min(received_ts) AS arrival FROM log GROUP BY ALL),
{sql.encounter_ctes("firsts", "greatest(a.arrival, b.arrival) AS known_ts")}
SELECT car_id1, car_id2, {sql.floor_div("ts", 86400)} AS day_no, count(*) AS n_encounters,
       min(known_ts) AS alert_ts, first(road_id ORDER BY known_ts, road_id) AS road_id
FROM met SEMI JOIN watched USING (car_id1, car_id2) GROUP BY ALL
"""
