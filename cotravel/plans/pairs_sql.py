"""DuckDB reference SQL for the pair queries, using a full self-join on ``road_id``."""

from cotravel.plans import common_sql as sql

_PRUNED_ENCOUNTERS = f"""{sql.PRUNED_LOG},
{sql.encounter_ctes("pruned", "least(a.day_no, b.day_no) AS day_no")},
together AS (SELECT * FROM met SEMI JOIN companions USING (car_id1, car_id2))"""

COMPANION_PAIRS = f"""
WITH {sql.TYPED_LOG}, {sql.encounter_ctes("log")}, {sql.DIRECTED_COMPANIONS} SELECT * FROM directed
"""

REAL_COMPANION_PAIRS = (
    f"WITH {sql.REAL_CARS}, {sql.encounter_ctes('real_cars')} SELECT * FROM companions"
)

PRUNED_COMPANION_PAIRS = f"""
WITH {_PRUNED_ENCOUNTERS}, {sql.DIRECTED_COMPANIONS}
SELECT *, rank() OVER (ORDER BY repeat_num DESC) AS rank_no, repeat_num > 10000 AS is_strong
FROM directed
"""

ENCOUNTERS = f"""
WITH {sql.TYPED_LOG}, {sql.encounter_ctes("log")}, own AS (FROM met WHERE 1 IN (car_id1, car_id2))
SELECT car_id1, car_id2, road_id, ts1, ts2 FROM own
UNION ALL SELECT car_id2, car_id1, road_id, ts2, ts1 FROM own
"""

FREQUENT_PAIR_KEYS = f"SELECT car_id1, car_id2 FROM ({COMPANION_PAIRS})"

FREQUENT_ENCOUNTERS = f"""
WITH {_PRUNED_ENCOUNTERS}
SELECT car_id1, car_id2, road_id, ts1, ts2 FROM together
UNION ALL SELECT car_id2, car_id1, road_id, ts2, ts1 FROM together
"""

TOP_PAIRS_SQL = f"""
WITH {_PRUNED_ENCOUNTERS}, {sql.DIRECTED_COMPANIONS}
SELECT row_number() OVER (ORDER BY repeat_num DESC, car_id1, car_id2) AS pos, *
FROM directed QUALIFY pos <= 20
"""

CAR_COMPANIONS = f"""
WITH {sql.TYPED_LOG}
SELECT b.car_id, count(*) AS repeat_num, count(DISTINCT a.road_id) AS n_roads,
       min(a.ts) AS first_ts, max(a.ts) AS last_ts, rank() OVER (ORDER BY count(*) DESC) AS rank_no
FROM log a JOIN log b ON a.road_id = b.road_id AND abs(a.ts::HUGEINT - b.ts) < 90
WHERE a.car_id = 1 AND b.car_id <> 1 GROUP BY b.car_id
"""

TOP_COMPANIONS_PER_CAR = f"""
WITH {_PRUNED_ENCOUNTERS},
best AS (
    SELECT car_id1 AS car_id,
           row_number() OVER (PARTITION BY car_id1 ORDER BY repeat_num DESC, car_id2) AS pos,
           car_id2 AS companion_id, repeat_num
    FROM (FROM counts UNION ALL SELECT car_id2, car_id1, repeat_num FROM counts) QUALIFY pos <= 3)
SELECT *, EXISTS (FROM best b WHERE b.car_id = a.companion_id AND b.companion_id = a.car_id)
          AS is_mutual
FROM best a
"""

CONSTANT_COMPANIONS = f"""
WITH {sql.TYPED_LOG},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY car_id) AS n FROM (SELECT DISTINCT * FROM log))
SELECT a.car_id, b.car_id AS companion_id, a.n AS n_sightings,
       count(DISTINCT (a.road_id, a.ts)) AS n_matched, n_matched / a.n AS share
FROM seen a JOIN seen b
  ON a.road_id = b.road_id AND a.car_id <> b.car_id AND abs(a.ts::HUGEINT - b.ts) < 90
WHERE a.n >= 10 GROUP BY a.car_id, b.car_id, a.n HAVING 5 * n_matched >= 4 * a.n
"""

COMPANION_PAIRS_BY_PASS = f"""
WITH {sql.PRUNED_LOG}, {sql.sessionize("stays", "pruned", "car_id, road_id", "60")},
passes AS (SELECT DISTINCT car_id, road_id, start_ts AS ts FROM stays), {sql.encounter_ctes("passes")}
SELECT car_id1, car_id2, count(*) AS n_meetings, count(DISTINCT road_id) AS n_roads
FROM met GROUP BY ALL HAVING n_meetings > 20
"""

PAIR_CHANCE_LIFT = f"""
WITH {_PRUNED_ENCOUNTERS},
visits AS (SELECT car_id, road_id, day_no, count(*) AS n FROM pruned GROUP BY ALL)
SELECT car_id1, car_id2, repeat_num, coalesce(sum(a.n * b.n), 0) * 179 / 86400 AS expected,
       repeat_num / nullif(expected, 0) AS lift
FROM companions JOIN visits a ON a.car_id = car_id1
LEFT JOIN visits b ON b.car_id = car_id2 AND b.road_id = a.road_id AND b.day_no = a.day_no
GROUP BY car_id1, car_id2, repeat_num
"""

PAIR_PROFILES = f"""
WITH {_PRUNED_ENCOUNTERS},
met_on AS (SELECT car_id1, car_id2, day_no AS ts FROM together),
{sql.sessionize("streaks", "met_on", "car_id1, car_id2", "2")},
longest AS (SELECT car_id1, car_id2, max(ts - start_ts) + 1 AS n FROM streaks GROUP BY ALL)
SELECT car_id1, car_id2, count(*) AS repeat_num, count(DISTINCT road_id) AS n_roads,
       count(DISTINCT day_no) AS n_days, n AS longest_streak, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) FILTER (ts2 > ts1) AS n_ahead,
       count(*) FILTER (ts2 < ts1) AS n_behind, median(ts2 - ts1) AS median_lag
FROM together JOIN longest USING (car_id1, car_id2) GROUP BY ALL
"""

JOINT_TRIPS = f"""
WITH {_PRUNED_ENCOUNTERS}, {sql.sessionize("trips", "together", "car_id1, car_id2", "1800")}
SELECT car_id1, car_id2, start_ts, first(road_id ORDER BY ts, road_id) AS first_road,
       max(ts) AS end_ts, last(road_id ORDER BY ts, road_id) AS last_road,
       count(*) AS n_encounters, count(DISTINCT road_id) AS n_roads
FROM trips GROUP BY ALL HAVING n_roads >= 2
"""

COMPANION_ROUTES = f"""
WITH RECURSIVE {_PRUNED_ENCOUNTERS}, {sql.sessionize("trips", "together", "car_id1, car_id2", "1800")},
arrivals AS (
    FROM (SELECT DISTINCT [car_id1, car_id2, start_ts] AS trip, start_ts, ts, road_id FROM trips)
    QUALIFY road_id IS DISTINCT FROM lag(road_id) OVER (PARTITION BY trip ORDER BY ts, road_id)),
paths AS MATERIALIZED (
    SELECT trip, {sql.floor_div("start_ts", 86400)} AS day_no, road_id,
           row_number() OVER (PARTITION BY trip ORDER BY ts, road_id) AS pos
    FROM arrivals),
regular AS (
    SELECT trip, day_no, pos, [road_id] AS roads FROM paths
    UNION ALL
    SELECT p.trip, p.day_no, p.pos, list_append(r.roads, p.road_id) AS longer
    FROM regular r JOIN paths p ON p.trip = r.trip AND p.pos = r.pos + 1
    QUALIFY count(DISTINCT p.day_no) OVER (PARTITION BY longer) >= 2),
parts AS (SELECT unnest([roads[2:], roads[:-2]]) AS roads FROM regular)
SELECT roads, count(DISTINCT trip) AS n_trips, count(DISTINCT trip[:2]) AS n_pairs,
       count(DISTINCT day_no) AS n_days
FROM regular ANTI JOIN parts USING (roads) WHERE len(roads) >= 3 GROUP BY roads
"""

WEEKLY_PAIR_CHANGES = f"""
WITH {_PRUNED_ENCOUNTERS},
weekly AS (
    SELECT car_id1, car_id2, {sql.floor_div("ts::HUGEINT + 259200", 604800)}::BIGINT AS week_no,
           count(*) AS n
    FROM met GROUP BY ALL),
shifted AS (SELECT car_id1, car_id2, week_no + 1 AS week_no, n FROM weekly)
SELECT car_id1, car_id2, week_no, coalesce(weekly.n, 0) AS repeat_num,
       coalesce(shifted.n, 0) AS prev_repeat_num,
       CASE WHEN repeat_num <= 20 THEN 'ended' WHEN prev_repeat_num <= 20 THEN 'new'
            ELSE 'kept' END AS status
FROM weekly FULL JOIN shifted USING (car_id1, car_id2, week_no)
WHERE repeat_num > 20 OR prev_repeat_num > 20
"""

COMPANION_HOTSPOTS = f"""
WITH {_PRUNED_ENCOUNTERS}
SELECT road_id, (ts % 86400 + 86400) % 86400 // 3600 AS hour_of_day,
       count(repeat_num) AS n_encounters,
       count(DISTINCT (car_id1, car_id2)) FILTER (repeat_num IS NOT NULL) AS n_pairs,
       count(repeat_num) / count(*) AS share
FROM met LEFT JOIN companions USING (car_id1, car_id2) GROUP BY ALL HAVING n_encounters > 0
"""

PRUNING_LOSS = f"""
WITH {sql.PRUNED_LOG},
in_full AS (WITH {sql.encounter_ctes("log")} FROM companions),
without_roads AS (WITH {sql.encounter_ctes("pruned_after_roads")} FROM counts),
without_cars AS (WITH {sql.encounter_ctes("pruned")} FROM counts)
SELECT car_id1, car_id2, in_full.repeat_num AS n_full,
       coalesce(without_roads.repeat_num, 0) AS n_after_roads,
       coalesce(without_cars.repeat_num, 0) AS n_pruned,
       CASE WHEN n_after_roads <= 20 THEN 'lost_by_roads' WHEN n_pruned <= 20 THEN 'lost_by_cars'
            ELSE 'kept' END AS fate
FROM in_full LEFT JOIN without_roads USING (car_id1, car_id2)
LEFT JOIN without_cars USING (car_id1, car_id2)
"""

PAIR_PARAMETER_SWEEP = f"""
WITH {_PRUNED_ENCOUNTERS},
grid AS (
    SELECT window_s::BIGINT AS window_s, unnest([20, 100, 1000, 10000])::BIGINT AS threshold
    FROM (SELECT unnest([30, 60, 90]) AS window_s)),
kept AS (
    SELECT window_s, threshold, car_id1, car_id2, count(*) AS n
    FROM grid JOIN met ON abs(ts1 - ts2) < window_s GROUP BY ALL HAVING n > threshold)
SELECT window_s, threshold, count(n) AS n_pairs,
       len(list_distinct(flatten(list([car_id1, car_id2])))) AS n_cars, max(n) AS max_repeat_num
FROM grid LEFT JOIN kept USING (window_s, threshold) GROUP BY ALL
"""
