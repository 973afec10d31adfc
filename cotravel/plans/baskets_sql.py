"""DuckDB reference SQL for the session and group queries."""

from cotravel.plans import common_sql as sql

_FULL_BASKETS = f"{sql.TYPED_LOG}, {sql.baskets('log')}"
_PRUNED_GROUPS = f"{sql.PRUNED_LOG}, {sql.baskets('pruned')}, {sql.car_groups()}"


def _rules_cte(groups_table: str) -> str:
    return f"""rules AS (
        SELECT part.cars AS antecedent, consequent, whole.freq, whole.freq / part.freq AS confidence
        FROM (SELECT *, unnest(cars) AS consequent FROM {groups_table}) whole
        JOIN {groups_table} part ON part.cars = list_filter(whole.cars, lambda c: c <> consequent)
        WHERE whole.freq >= 5 AND 5 * whole.freq >= 4 * part.freq)"""


GAP_SESSIONS = f"""
WITH {_FULL_BASKETS}
SELECT car_id, road_id, ts,
       dense_rank() OVER (PARTITION BY road_id ORDER BY start_ts) AS session_no, start_ts
FROM labeled
"""

ROAD_SESSIONS = f"""
WITH {_FULL_BASKETS}
SELECT road_id, row_number() OVER (PARTITION BY road_id ORDER BY start_ts) AS session_no,
       start_ts, end_ts, n_sightings, n_cars
FROM sessions
"""

BASKET_MEMBERS = f"""
WITH {_FULL_BASKETS}
SELECT road_id, start_ts, car_id, first_ts,
       row_number() OVER (PARTITION BY road_id, start_ts ORDER BY first_ts, car_id) AS pos,
       is_closed
FROM members
"""

BASKETS_CLOSED_ONLY = f"""
WITH {_FULL_BASKETS} SELECT road_id, start_ts, car_id, first_ts FROM members WHERE is_closed
"""

ROADS_WITH_BASKETS = f"""
WITH {_FULL_BASKETS}
SELECT road_id, count(*) AS n_baskets, max(n_cars) AS max_cars
FROM sessions WHERE n_sightings >= 2 GROUP BY road_id
"""

BASKET_SIZE_SWEEP = f"""
WITH {sql.TYPED_LOG},
swept AS (SELECT *, unnest([15, 30, 60, 120])::BIGINT AS gap_s FROM (SELECT DISTINCT * FROM log)),
{sql.sessionize("labeled", "swept", "gap_s, road_id", "gap_s")}
SELECT gap_s, n_cars, count(*) AS n_baskets, sum(n)::BIGINT AS n_sightings
FROM (SELECT gap_s, count(DISTINCT car_id) AS n_cars, count(*) AS n
      FROM labeled GROUP BY gap_s, road_id, start_ts HAVING n >= 2)
GROUP BY ALL
"""

CAR_SUPPORT = f"WITH {_FULL_BASKETS} SELECT * FROM supports"

TOP_FREQUENT_CARS = f"""
WITH {_FULL_BASKETS}
SELECT row_number() OVER (ORDER BY support DESC, car_id) AS pos, *, count(*) OVER () AS n_frequent
FROM supports WHERE support >= 5 QUALIFY pos <= 100
"""

COMPANION_GROUPS = f"""
WITH RECURSIVE {_FULL_BASKETS}, {sql.car_groups(sql.ONE_PERCENT_OF_BASKETS)}
SELECT * FROM car_groups
"""

FREQUENT_GROUPS_ALL_SIZES = f"""
WITH RECURSIVE {_PRUNED_GROUPS} SELECT cars, len(cars) AS n_cars, freq FROM car_groups
"""

MAXIMAL_GROUPS = f"""
WITH RECURSIVE {_PRUNED_GROUPS},
extendable AS (
    SELECT list_filter(cars, lambda c: c <> extra) AS cars
    FROM (SELECT cars, unnest(cars) AS extra FROM car_groups))
SELECT cars, count(*) AS freq, count(DISTINCT road_id) AS n_roads, min(start_ts) AS first_ts,
       max(start_ts) AS last_ts
FROM subsets ANTI JOIN extendable USING (cars) WHERE len(cars) >= 2 GROUP BY cars
"""

RECURRING_GROUPS = f"""
WITH RECURSIVE {_PRUNED_GROUPS}
SELECT cars, list(day_no ORDER BY day_no) AS day_nos, sum(n)::BIGINT AS freq
FROM (SELECT cars, {sql.floor_div("start_ts", 86400)} AS day_no, count(*) AS n
      FROM subsets WHERE len(cars) >= 2 GROUP BY ALL HAVING n >= 5)
GROUP BY cars HAVING count(*) >= 2
"""

GROUP_RULES = f"""
WITH RECURSIVE {_PRUNED_GROUPS}, {_rules_cte("car_groups")}
SELECT rules.*, confidence / (support / (SELECT n FROM basket_total)) AS lift
FROM rules JOIN supports ON car_id = consequent
"""

MISSING_MEMBER_PREDICTION = f"""
WITH RECURSIVE {_PRUNED_GROUPS},
trained AS (SELECT cars, count(*) AS freq FROM subsets WHERE start_ts < 1692057600 GROUP BY cars),
{_rules_cte("trained")},
implied AS (
    SELECT road_id, start_ts, consequent AS car_id, max(confidence) AS confidence
    FROM subsets JOIN rules ON cars = antecedent WHERE start_ts >= 1692057600 GROUP BY ALL)
SELECT * FROM implied ANTI JOIN members USING (road_id, start_ts, car_id)
"""

METHOD_AGREEMENT = f"""
WITH {sql.PRUNED_LOG}, {sql.encounter_ctes("pruned")}, {sql.baskets("pruned")},
shared AS (
    SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS n
    FROM members a JOIN members b USING (road_id, start_ts) WHERE a.car_id < b.car_id GROUP BY ALL),
compared AS (
    SELECT car_id1, car_id2, coalesce(repeat_num, 0) AS repeat_num, coalesce(n, 0) AS n_baskets
    FROM counts FULL JOIN shared USING (car_id1, car_id2))
SELECT *, CASE WHEN n_baskets < 5 THEN 'pairs' WHEN repeat_num <= 20 THEN 'baskets'
               ELSE 'both' END AS found_by
FROM compared WHERE repeat_num > 20 OR n_baskets >= 5
"""
