"""DuckDB reference SQL for the convoy and network queries that can be expressed in SQL."""

from cotravel.plans import common_sql as sql

_LOG_CONVOYS = (
    f"{sql.PRUNED_LOG}, {sql.encounter_ctes('pruned')}, {sql.convoys('companions')}"
)

READ_PAIR_REPORT = f"WITH {sql.PAIR_REPORT} SELECT * FROM reported"

PAIR_REPORT_AUDIT = f"""
WITH {sql.PAIR_REPORT},
compared AS (
    SELECT a.*, bool_or(b.repeat_num <> a.repeat_num) AS conflicts,
           bool_or(b.car_id1 = a.car_id1 AND b.line_id < a.line_id) AS repeats,
           bool_or(b.car_id1 = a.car_id2) AS has_reverse
    FROM well_formed a JOIN well_formed b
      ON list_sort([a.car_id1, a.car_id2]) = list_sort([b.car_id1, b.car_id2])
    GROUP BY ALL)
SELECT line_id,
       CASE WHEN car_id1 IS NULL THEN 'malformed' WHEN car_id1 = car_id2 THEN 'self_pair'
            WHEN conflicts THEN 'conflict' WHEN repeats THEN 'repeat'
            WHEN NOT has_reverse THEN 'one_way' END AS problem,
       car_id1, car_id2, repeat_num
FROM pair_lines LEFT JOIN compared USING (line_id) WHERE problem IS NOT NULL
"""

PAIR_REPORT_SUMMARY = f"""
WITH {sql.PAIR_REPORT}
SELECT (SELECT count(*) FROM reported) AS n_good_lines, count(*) AS n_pairs,
       (SELECT count(*) FROM degrees) AS n_cars,
       count(*) FILTER (repeat_num > 10000) AS n_strong_pairs, max(repeat_num) AS max_repeat_num
FROM links
"""

CONVOYS = (
    f"WITH RECURSIVE {sql.PAIR_REPORT}, {sql.convoys('reported')} SELECT * FROM convoys"
)

COMPANION_CONVOYS = f"WITH RECURSIVE {_LOG_CONVOYS} SELECT * FROM convoys"

CONVOY_COHESION = f"""
WITH RECURSIVE {sql.PAIR_REPORT}, {sql.convoys("reported")},
inner_lines AS (
    SELECT a.scope AS repeat_num, a.root AS convoy_id, list_sort([car_id1, car_id2]) AS pair,
           reported.repeat_num = a.scope AS is_own
    FROM reported JOIN labels a ON a.car_id = car_id1
    JOIN labels b ON b.car_id = car_id2 AND b.scope = a.scope AND b.root = a.root)
SELECT repeat_num, convoy_id, len(cars) AS n_cars, count(DISTINCT pair) FILTER (is_own) AS n_links,
       count(DISTINCT pair) AS n_links_any, 2 * n_links_any / (n_cars * (n_cars - 1)) AS density
FROM convoys JOIN inner_lines USING (repeat_num, convoy_id) GROUP BY repeat_num, convoy_id, n_cars
"""

CONVOY_PASSAGES = f"""
WITH RECURSIVE {_LOG_CONVOYS},
{sql.sessionize("passed", "pruned JOIN labels USING (car_id)", "scope, root, road_id", "90")}
SELECT repeat_num, convoy_id, road_id, start_ts, max(ts) AS end_ts, len(cars) AS n_cars,
       first(car_id ORDER BY ts, car_id) AS leader_id
FROM passed JOIN convoys ON repeat_num = scope AND convoy_id = root
GROUP BY repeat_num, convoy_id, road_id, start_ts, n_cars HAVING count(DISTINCT car_id) = n_cars
"""

COMPANION_NETWORKS = f"""
WITH RECURSIVE {sql.PAIR_REPORT}, {sql.connected_components("(SELECT 0 AS scope, * FROM links)")}
SELECT car_id, root AS network_id, count(*) OVER (PARTITION BY root) AS n_cars, n_companions
FROM labels JOIN degrees USING (car_id)
"""

CONVOY_HIERARCHY = f"""
WITH RECURSIVE {sql.PAIR_REPORT},
ladder (scope, below) AS (VALUES (20::BIGINT, NULL), (100, 20), (1000, 100), (10000, 1000)),
kept AS (SELECT * FROM links JOIN ladder ON repeat_num > scope), {sql.connected_components("kept")},
sizes AS (SELECT scope, root, count(*) AS n_cars FROM labels GROUP BY ALL),
link_counts AS (
    SELECT kept.scope, below, root, count(*) AS n_links
    FROM kept JOIN labels ON labels.scope = kept.scope AND car_id = car_id1 GROUP BY ALL)
SELECT sizes.scope AS threshold, sizes.root AS group_id, n_cars, n_links, parent.root AS parent_id
FROM sizes JOIN link_counts USING (scope, root)
LEFT JOIN labels parent ON parent.scope = below AND parent.car_id = sizes.root
"""

COMPANION_HOPS = f"""
WITH RECURSIVE {sql.PAIR_REPORT},
reached (car_id, hops, via_id) USING KEY (car_id) AS (
    SELECT car_id, 0::BIGINT, NULL::BIGINT FROM degrees WHERE car_id = 1
    UNION ALL
    SELECT other, min(hops) + 1, min(car_id) FROM reached JOIN neighbors USING (car_id)
    WHERE other NOT IN (SELECT car_id FROM recurring.reached) GROUP BY other)
SELECT * FROM reached
"""

STRICT_CONVOYS = f"""
WITH RECURSIVE {sql.PAIR_REPORT},
circles AS MATERIALIZED (SELECT car_id, list(other) AS circle FROM neighbors GROUP BY car_id),
cliques AS (
    SELECT [car_id] AS cars, circle AS common FROM circles
    UNION ALL
    SELECT list_append(cars, car_id), list_intersect(common, circle)
    FROM (SELECT *, unnest(common) AS car_id FROM cliques) JOIN circles USING (car_id)
    WHERE car_id > cars[-1])
SELECT cars, len(cars) AS n_cars, min(repeat_num) AS min_repeat_num,
       max(repeat_num) AS max_repeat_num
FROM (SELECT cars, unnest(cars) AS car_id1 FROM cliques WHERE len(cars) >= 3 AND len(common) = 0)
JOIN links USING (car_id1) WHERE list_contains(cars, car_id2) GROUP BY cars
"""

COMPANION_TRIANGLES = f"""
WITH {sql.PAIR_REPORT},
corners AS (
    SELECT unnest([a.car_id1, a.car_id2, b.car_id2]) AS car_id, 1 AS one
    FROM links a JOIN links b ON b.car_id1 = a.car_id2
    JOIN links c ON c.car_id1 = a.car_id1 AND c.car_id2 = b.car_id2)
SELECT car_id, n_companions, count(one) AS n_triangles,
       2 * n_triangles / nullif(n_companions * (n_companions - 1), 0) AS closure
FROM degrees LEFT JOIN corners USING (car_id) GROUP BY car_id, n_companions
"""
