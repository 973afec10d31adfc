"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Each is a ``name AS (...)`` clause. Log tables have ``car_id``, ``road_id``, ``ts`` and ``day_no``.
"""


def floor_div(value: str, divisor: int) -> str:
    """Return SQL for ``floor(value / divisor)`` using integer arithmetic."""
    return f"(({value}) // {divisor} - (({value}) % {divisor} < 0)::INT)"


def integer(field: str) -> str:
    """Return SQL that casts a text field to a 64-bit integer, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({field}, ' ') AS BIGINT) END"
    )


def parsed(table: str, line: str = "line", time: str = "f[3]") -> str:
    """Build the ``parsed`` CTE, adding nullable ``car_id``, ``road_id`` and ``ts`` to each line."""
    return f"""parsed AS (
        SELECT *, {integer("f[1]")} AS car_id, {integer("f[2]")} AS road_id, {integer(time)} AS ts
        FROM (SELECT *, string_split({line}, ',') AS f FROM {table}))"""


def complete_rows_cte(source: str, name: str = "log") -> str:
    """Build a CTE that drops ``source`` rows with a null key column and adds ``day_no``."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, {floor_div("ts", 86400)} AS day_no FROM {source}
        WHERE car_id IS NOT NULL AND road_id IS NOT NULL AND ts IS NOT NULL)"""


def pruned(source: str = "log", name: str = "pruned") -> str:
    """Build the pruned log CTE and the intermediate ``NAME_dropped`` and ``NAME_after_roads``."""
    return f"""{name}_dropped AS (
        SELECT day_no,
               row_number() OVER (PARTITION BY day_no ORDER BY count(*) DESC, road_id) AS pos,
               road_id, count(*) AS n_sightings
        FROM {source} GROUP BY day_no, road_id QUALIFY pos <= 6),
    {name}_after_roads AS (SELECT * FROM {source} ANTI JOIN {name}_dropped USING (day_no, road_id)),
    {name} AS MATERIALIZED (
        SELECT * FROM {name}_after_roads
        QUALIFY count(*) OVER (PARTITION BY day_no, car_id) >= 10)"""


def encounter_ctes(source: str, *extra_columns: str) -> str:
    """Build CTEs for encounters (``met``), per-pair ``counts`` and ``companions`` (count > 20)."""
    return f"""met AS MATERIALIZED (
        SELECT a.car_id AS car_id1, b.car_id AS car_id2, a.road_id, a.ts AS ts1, b.ts AS ts2,
               {", ".join(["least(a.ts, b.ts) AS ts", *extra_columns])}
        FROM {source} a JOIN {source} b
          ON a.road_id = b.road_id AND a.car_id < b.car_id AND abs(a.ts::HUGEINT - b.ts) < 90),
    counts AS (SELECT car_id1, car_id2, count(*) AS repeat_num FROM met GROUP BY ALL),
    companions AS (SELECT * FROM counts WHERE repeat_num > 20)"""


def sessionize(name: str, source: str, keys: str, gap: str) -> str:
    """Build a CTE adding each row's session ``start_ts``, splitting on gaps of at least ``gap``."""
    return f"""{name} AS MATERIALIZED (
        SELECT *, max(CASE WHEN pause < {gap} THEN NULL ELSE ts END)
                  OVER (PARTITION BY {keys} ORDER BY ts) AS start_ts
        FROM (SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY {keys} ORDER BY ts) AS pause
              FROM {source}))"""


def baskets(source: str, predicate: str = "true") -> str:
    """Build CTEs for ``labeled`` distinct sightings, their ``sessions`` and basket ``members``."""
    deduplicated = f"(SELECT DISTINCT car_id, road_id, ts FROM {source})"
    return f"""{sessionize("labeled", deduplicated, "road_id", "60")},
    sessions AS (
        SELECT road_id, start_ts, max(ts) AS end_ts, count(*) AS n_sightings,
               count(DISTINCT car_id) AS n_cars,
               start_ts < max(start_ts) OVER (PARTITION BY road_id) AS is_closed
        FROM labeled GROUP BY road_id, start_ts),
    members AS MATERIALIZED (
        SELECT road_id, start_ts, car_id, min(ts) AS first_ts, is_closed
        FROM labeled JOIN sessions USING (road_id, start_ts)
        WHERE n_sightings >= 2 AND {predicate} GROUP BY ALL),
    supports AS (SELECT car_id, count(*) AS support FROM members GROUP BY ALL),
    basket_total AS (SELECT count(DISTINCT (road_id, start_ts)) AS n FROM members)"""


def car_groups(min_count: str = "5") -> str:
    """Build CTEs for each basket's frequent ``subsets`` and their frequencies (``car_groups``)."""
    return f"""items AS MATERIALIZED (
        SELECT * FROM members JOIN supports USING (car_id) WHERE support >= {min_count}),
    subsets AS (
        SELECT road_id, start_ts, [car_id] AS cars FROM items
        UNION ALL
        SELECT road_id, start_ts, list_append(s.cars, car_id) AS larger
        FROM subsets s JOIN items USING (road_id, start_ts) WHERE car_id > s.cars[-1]
        QUALIFY count(*) OVER (PARTITION BY larger) >= {min_count}),
    car_groups AS (SELECT cars, count(*) AS freq FROM subsets GROUP BY ALL)"""


def connected_components(scoped_edges: str) -> str:
    """Build ``labels``, mapping each car to its component's minimum ID (``root``) per ``scope``."""
    return f"""steps AS MATERIALIZED (
        SELECT scope, car_id1 AS car_id, car_id2 AS other FROM {scoped_edges}
        UNION SELECT scope, car_id2, car_id1 FROM {scoped_edges}),
    reach AS (
        SELECT scope, car_id, car_id AS root FROM steps GROUP BY ALL HAVING min(other) > car_id
        UNION
        SELECT scope, other, root FROM reach JOIN steps USING (scope, car_id) WHERE other > root),
    labels AS MATERIALIZED (SELECT scope, car_id, min(root) AS root FROM reach GROUP BY ALL)"""


def convoys(pairs: str) -> str:
    """Build CTEs that merge ``pairs`` into ``convoys``, with their members in ``labels``."""
    return f"""{connected_components(f"(SELECT repeat_num AS scope, * FROM {pairs})")},
    convoys AS (
        SELECT scope AS repeat_num, root AS convoy_id, list(car_id ORDER BY car_id) AS cars
        FROM labels GROUP BY ALL)"""


TYPED_LOG = complete_rows_cte("sightings")
PRUNED_LOG = f"{TYPED_LOG}, {pruned()}"
RAW_LOG = f"{parsed('log_lines')}, {complete_rows_cte('parsed')}"
SPACE_STRIPPED_LOG = (
    parsed("log_lines", line="replace(line, ' ', '')")
    + f", {complete_rows_cte('parsed')}"
)
PADDED_LOG = f"{parsed('day_lines', time='f[3][:-2]')}, {complete_rows_cte('parsed')}"
ON_TIME_FEED = complete_rows_cte(
    "(FROM sighting_feed WHERE received_ts::HUGEINT - ts BETWEEN 0 AND 3600)"
)

MOVES = """moves AS (
    SELECT *, lead(road_id) OVER w <> road_id AND lead(ts::HUGEINT) OVER w - ts < 30 AS jumps
    FROM (SELECT DISTINCT * FROM log) WINDOW w AS (PARTITION BY car_id ORDER BY ts, road_id))"""

REAL_CARS = f"""{TYPED_LOG}, {MOVES},
real_cars AS (
    FROM log WHERE car_id <> 0
    AND car_id NOT IN (
        SELECT car_id FROM moves GROUP BY ALL
        HAVING count_if(jumps) >= 10 AND count_if(jumps) > count(*) * 0.01::DOUBLE))"""

ONE_PERCENT_OF_BASKETS = "(SELECT ceil(0.01::DOUBLE * n) FROM basket_total)"

DIRECTED_COMPANIONS = """directed AS (
    FROM companions UNION ALL SELECT car_id2, car_id1, repeat_num FROM companions)"""

PAIR_REPORT = r"""well_formed AS MATERIALIZED (
        SELECT line_id, TRY_CAST(m.a AS BIGINT) AS car_id1, TRY_CAST(m.b AS BIGINT) AS car_id2,
               TRY_CAST(m.n AS BIGINT) AS repeat_num
        FROM (SELECT line_id, regexp_extract(line, '^\[(-?[0-9]+),(-?[0-9]+),(-?[0-9]+)\]\r?$',
                                             ['a', 'b', 'n']) AS m FROM pair_lines)
        WHERE car_id1 IS NOT NULL AND car_id2 IS NOT NULL AND repeat_num IS NOT NULL),
    reported AS (SELECT car_id1, car_id2, repeat_num FROM well_formed WHERE car_id1 <> car_id2),
    links AS MATERIALIZED (
        SELECT least(r.car_id1, r.car_id2) AS car_id1, greatest(r.car_id1, r.car_id2) AS car_id2,
               max(repeat_num) AS repeat_num
        FROM reported r GROUP BY ALL),
    neighbors AS MATERIALIZED (
        SELECT car_id1 AS car_id, car_id2 AS other FROM links
        UNION ALL SELECT car_id2, car_id1 FROM links),
    degrees AS (SELECT car_id, count(*) AS n_companions FROM neighbors GROUP BY ALL)"""
