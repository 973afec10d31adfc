"""DuckDB reference SQL for the file-based jobs and stores."""

from cotravel.plans import common_sql as sql

PAIR_REPORT_JOB = f"""
WITH {sql.PADDED_LOG}, {sql.encounter_ctes("log")}, {sql.DIRECTED_COMPANIONS}
SELECT *, '[' || car_id1 || ',' || car_id2 || ',' || repeat_num || ']' AS report_line FROM directed
"""

CAR_LOOKUP_JOB = (
    f"WITH {sql.RAW_LOG} SELECT car_id, road_id, ts FROM log WHERE car_id = 1"
)

DAILY_SPLIT_JOB = f"""
WITH {sql.RAW_LOG}
SELECT day_no, row_number() OVER (PARTITION BY day_no ORDER BY ts, road_id, car_id) AS pos,
       car_id, road_id, ts
FROM log
"""

PRUNE_LOG_JOB = (
    f"WITH {sql.RAW_LOG}, {sql.pruned()} SELECT day_no, car_id, road_id, ts FROM pruned"
)

CONVOY_MERGE_JOB = f"""
WITH RECURSIVE {sql.PAIR_REPORT}, {sql.convoys("reported")}
SELECT *, '[' || array_to_string(cars, ',') || ']' || repeat_num AS report_line
FROM convoys WHERE repeat_num > (SELECT min(repeat_num) FROM reported)
"""

LOG_TO_CONVOYS_JOB = f"""
WITH RECURSIVE {sql.RAW_LOG}, {sql.pruned()}, {sql.encounter_ctes("pruned")}, {sql.convoys("companions")}
SELECT * FROM convoys
"""

FREQUENT_GROUPS_JOB = f"""
WITH RECURSIVE {sql.SPACE_STRIPPED_LOG}, {sql.baskets("log", "is_closed")},
{sql.car_groups(sql.ONE_PERCENT_OF_BASKETS)}
SELECT *, '[[' || array_to_string(cars, ', ') || ']],' || freq AS report_line FROM car_groups
"""

FREQUENT_CARS_JOB = f"""
WITH {sql.SPACE_STRIPPED_LOG}, {sql.baskets("log", "is_closed")}
SELECT *, '(' || car_id || ',' || support || ')' AS report_line FROM supports WHERE support >= 5
"""

TYPED_LOAD_JOB = f"""
WITH {sql.parsed("log_lines")}
SELECT line_id, car_id, road_id, ts,
       CASE WHEN car_id IS NULL OR road_id IS NULL OR ts IS NULL THEN line END AS bad_line
FROM parsed
"""

LOG_VALIDATION = f"""
WITH {sql.parsed("log_lines")}
SELECT file_name,
       CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(f) < 3 THEN 'short'
            WHEN car_id IS NULL THEN 'bad_car' WHEN road_id IS NULL THEN 'bad_road'
            WHEN ts IS NULL THEN 'bad_time' ELSE 'good' END AS status,
       count(*) AS n_lines, min(line_id) AS first_line_id,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM parsed GROUP BY file_name, status
"""

DAY_EXTRACT = f"""
WITH {sql.TYPED_LOG}
SELECT car_id, road_id, ts, car_id || ',' || road_id || ',' || ts AS line
FROM log WHERE day_no = DATE '2023-08-31' - DATE '1970-01-01'
"""

_ADDED_BY_FEED = f"""{sql.TYPED_LOG}, {sql.complete_rows_cte("sighting_feed", "feed")},
added AS (SELECT car_id, road_id, ts, day_no FROM feed EXCEPT SELECT * FROM log)"""

FEED_MERGE_STORE = f"""
WITH {_ADDED_BY_FEED},
tagged AS (
    SELECT day_no, 'old' AS kind FROM (SELECT DISTINCT * FROM log)
    UNION ALL SELECT day_no, 'added' FROM added
    UNION ALL SELECT day_no, 'delivered' FROM feed)
SELECT day_no, count(*) FILTER (kind = 'old') AS n_before,
       count(*) FILTER (kind = 'added') AS n_inserted,
       count(*) FILTER (kind = 'delivered') - n_inserted AS n_skipped,
       n_before + n_inserted AS n_after
FROM tagged GROUP BY day_no
"""

_LATER_BATCH = (
    sql.floor_div("greatest(a.received_ts, b.received_ts)", 86400) + " AS batch"
)

PAIR_COUNTS_UPSERT = f"""
WITH {sql.complete_rows_cte("sighting_feed")}, {sql.encounter_ctes("log", _LATER_BATCH)}
SELECT car_id1, car_id2, count(*) AS repeat_num, min(batch) AS first_batch,
       max(batch) AS last_batch, list(batch ORDER BY batch)[21] AS qualified_batch
FROM met GROUP BY ALL HAVING count(*) > 20
"""

PRUNED_LOG_REFRESH = f"""
WITH {_ADDED_BY_FEED}, grown AS (FROM log UNION ALL FROM added),
{sql.pruned("log", "old")}, {sql.pruned("grown", "fresh")}
SELECT day_no, car_id, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
FROM (SELECT *, true AS is_old FROM old UNION ALL SELECT *, false FROM fresh)
GROUP BY ALL HAVING n_before <> n_after
"""
