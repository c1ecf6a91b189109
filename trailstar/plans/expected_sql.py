"""SQL statements of what several jobs return, written for DuckDB over the raw tables
registered as views under their names.  They state the results independently of the
DataFrame code and are used to test it.

The found-treasure fact can be stated without the user history: the versions of a user are
contiguous from the first (which also matches earlier times) to the open end, so a log's
user lookup succeeds exactly when its hunter has a dimension row, that is when the hunter
appears in some extract having found at least one treasure before the day after it.
"""

FOUND_FACT_CTE = """
WITH logs AS (SELECT DISTINCT ON (id) * FROM treasure_log),
found AS (SELECT * FROM logs WHERE log_type = 2),
dim_users AS (
  SELECT DISTINCT h.id FROM hunters h
  JOIN found f ON f.hunter_id = h.id AND f.log_time < h.extract_date + INTERVAL 1 DAY),
links AS (SELECT DISTINCT ON (stages_id) treasure_id, stages_id FROM treasure_stages),
linked AS (SELECT l.treasure_id, l.stages_id, s.visibility FROM links l JOIN stages s ON s.id = l.stages_id),
prof AS (
  SELECT t.id AS treasure_id, t.difficulty, t.terrain,
         count(DISTINCT k.stages_id) AS stage_count, max(k.visibility) AS max_visibility
  FROM treasures t LEFT JOIN linked k ON k.treasure_id = t.id
  GROUP BY t.id, t.difficulty, t.terrain),
types AS (
  SELECT treasure_id, stage_count, max_visibility, difficulty, terrain,
         CASE WHEN difficulty BETWEEN 0 AND 4 AND terrain BETWEEN 0 AND 4
                   AND stage_count BETWEEN 1 AND 3 AND max_visibility BETWEEN 0 AND 2
              THEN CAST(45 * difficulty + 9 * terrain + 3 * (stage_count - 1) + max_visibility + 1 AS INTEGER)
         END AS treasure_type_sk
  FROM prof),
cal AS (SELECT CAST(min(log_time) AS DATE) AS s FROM found WHERE log_time IS NOT NULL),
judged AS (
  SELECT f.*, t.treasure_type_sk, t.difficulty, t.terrain, t.max_visibility, t.stage_count,
         CAST(f.session_start AS DATE) AS d,
         CASE WHEN u.id IS NULL THEN 'unknown_user'
              WHEN t.treasure_type_sk IS NULL THEN 'unknown_treasure_type'
              WHEN f.session_start IS NULL OR CAST(f.session_start AS DATE) < cal.s
                   OR CAST(f.session_start AS DATE) > DATE '2100-01-01' THEN 'unknown_day'
         END AS reason
  FROM found f CROSS JOIN cal
  LEFT JOIN dim_users u ON u.id = f.hunter_id
  LEFT JOIN types t ON t.treasure_id = f.treasure_id),
fact AS (SELECT * FROM judged WHERE reason IS NULL)
"""

SEASON = ("CASE WHEN month(d) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(d) BETWEEN 6 AND 8 "
          "THEN 'Summer' WHEN month(d) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END")

FINDS_BY_DIFFICULTY_WEEKDAY = FOUND_FACT_CTE + """
SELECT CAST(difficulty AS INTEGER) AS difficulty, dayname(d) AS weekday, count(*) AS finds
FROM fact GROUP BY 1, 2 ORDER BY 1, 2
"""

FINDS_BY_CALENDAR = FOUND_FACT_CTE + f"""
SELECT CAST(day(d) AS INTEGER) AS day_of_month, dayname(d) AS weekday, monthname(d) AS month_name,
       {SEASON} AS season, count(*) AS finds
FROM fact GROUP BY 1, 2, 3, 4
"""

FINDS_BY_DIFFICULTY = FOUND_FACT_CTE + """
SELECT CAST(difficulty AS INTEGER) AS difficulty, count(*) AS finds FROM fact GROUP BY 1
"""

FINDS_BY_CACHE_TYPE = FOUND_FACT_CTE + """
SELECT CASE WHEN terrain = 0 THEN 'Physical' ELSE 'Virtual' END AS cache_type, count(*) AS finds
FROM fact GROUP BY 1
"""

FACT_REJECTS = FOUND_FACT_CTE + """
SELECT id AS log_id, reason FROM judged WHERE reason IS NOT NULL
"""

TREASURE_PROFILE = FOUND_FACT_CTE + """
SELECT treasure_id, CAST(stage_count AS BIGINT) AS stage_count,
       CAST(max_visibility AS INTEGER) AS max_visibility, treasure_type_sk
FROM types
"""

DEDUPE_TREASURE_LOG = """
SELECT DISTINCT ON (id) id, hunter_id, treasure_id, log_type, log_time, session_start FROM treasure_log
"""

LOAD_DIM_DAY = """
WITH s AS (SELECT CAST(min(log_time) AS DATE) AS s FROM treasure_log WHERE log_type = 2 AND log_time IS NOT NULL),
days AS (SELECT s.s, CAST(g.generate_series AS DATE) AS d
         FROM s, generate_series(s.s, DATE '2100-01-01', INTERVAL 1 DAY) g WHERE s.s IS NOT NULL)
SELECT CAST(d - s + 1 AS INTEGER) AS day_sk, d AS date, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       dayname(d) AS weekday, monthname(d) AS month_name,
       """ + SEASON + """ AS season
FROM days
"""

LOAD_DIM_DAY_QUARTER = """
WITH s AS (SELECT min(order_date) AS s FROM rep_orders),
days AS (SELECT s.s, CAST(g.generate_series AS DATE) AS d
         FROM s, generate_series(s.s, DATE '2040-01-01', INTERVAL 1 DAY) g WHERE s.s IS NOT NULL)
SELECT CAST(d - s + 1 AS INTEGER) AS date_sk, d AS date, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       dayname(d) AS weekday, monthname(d) AS month_name,
       CAST((month(d) - 1) // 3 + 1 AS INTEGER) AS quarter
FROM days
"""

LOAD_DIM_TREASURE_TYPE = """
SELECT CAST(45 * d + 9 * t + 3 * (s - 1) + v + 1 AS INTEGER) AS treasure_type_sk,
       CAST(d AS INTEGER) AS difficulty, CAST(t AS INTEGER) AS terrain, CAST(s AS INTEGER) AS size,
       CAST(v AS INTEGER) AS visibility
FROM range(0, 5) r1(d), range(0, 5) r2(t), range(1, 4) r3(s), range(0, 3) r4(v)
"""

TREASURE_TYPE_FILTER = """
SELECT CAST(9 * 0 + 3 * (s - 1) + v + 1 AS INTEGER) AS treasure_type_sk, 0 AS difficulty,
       0 AS terrain, CAST(s AS INTEGER) AS size, CAST(v AS INTEGER) AS visibility
FROM range(1, 4) r3(s), range(0, 3) r4(v)
"""

REFRESH_TREASURE_TYPE_SUMMARY = """
SELECT CAST(d AS INTEGER) AS difficulty, CAST(t AS INTEGER) AS terrain, CAST(9 AS BIGINT) AS size,
       CAST(9.0 AS DOUBLE) AS total_visibility
FROM range(0, 5) r1(d), range(0, 5) r2(t)
"""

LOAD_DIM_RAIN = """
SELECT * FROM (VALUES (1, 'No Rain'), (2, 'With Rain'), (3, 'Unknown')) v(rain_id, rain_category)
"""

TOP_CITIES = """
WITH logs AS (SELECT DISTINCT ON (id) * FROM treasure_log WHERE log_time IS NOT NULL)
SELECT c.city_name, c.latitude, c.longitude, count(*) AS log_count
FROM logs l JOIN treasures t ON t.id = l.treasure_id JOIN cities c ON c.city_id = t.city_city_id
GROUP BY 1, 2, 3
ORDER BY log_count DESC, city_name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
LIMIT 10
"""

WEATHER_GAP_FILL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM weather_responses WHERE status <> 200)
SELECT r.request_id, CAST(date_trunc('month', r.start_date) AS TIMESTAMP) + h * INTERVAL 1 HOUR AS date,
       1 AS day, CAST(h AS INTEGER) AS hour, r.city_name AS city, CAST(NULL AS INTEGER) AS weather_code,
       'UNKNOWN' AS weather_type
FROM r, range(0, 24) g(h)
"""

TREASURE_STAGE_FLAT = """
WITH links AS (SELECT DISTINCT treasure_id, stages_id FROM treasure_stages)
SELECT t.id AS treasure_id, t.difficulty, t.terrain, c.city_name, k.name AS country_name,
       k.code3 AS country_code, s.id AS stage_id, s.container_size, s.description, s.latitude,
       s.longitude, s.sequence_number, s.type, s.visibility
FROM treasures t JOIN cities c ON c.city_id = t.city_city_id JOIN countries k ON k.code = c.country_code
JOIN links l ON l.treasure_id = t.id JOIN stages s ON s.id = l.stages_id
"""

CHECK_CONSTRAINTS = """
SELECT 'treasure_log.id unique' AS rule,
       (SELECT count(*) FROM (SELECT id FROM treasure_log GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'treasure_log.hunter_id references hunters',
       (SELECT count(*) FROM treasure_log l WHERE l.hunter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hunters h WHERE h.id = l.hunter_id))
UNION ALL SELECT 'treasure_log.treasure_id references treasures',
       (SELECT count(*) FROM treasure_log l WHERE l.treasure_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM treasures t WHERE t.id = l.treasure_id))
UNION ALL SELECT 'treasure_log.session_start not null',
       (SELECT count(*) FROM treasure_log WHERE session_start IS NULL)
UNION ALL SELECT 'treasures.owner_id references hunters',
       (SELECT count(*) FROM treasures t WHERE t.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hunters h WHERE h.id = t.owner_id))
UNION ALL SELECT 'cities.country_code references countries',
       (SELECT count(*) FROM cities c WHERE c.country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries k WHERE k.code = c.country_code))
UNION ALL SELECT 'treasure_stages.stages_id references stages',
       (SELECT count(*) FROM treasure_stages b WHERE b.stages_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stages s WHERE s.id = b.stages_id))
UNION ALL SELECT 'stages.visibility not null', (SELECT count(*) FROM stages WHERE visibility IS NULL)
"""

VALIDATE_TREASURE_LOG = """
WITH logs AS (SELECT DISTINCT ON (id) * FROM treasure_log)
SELECT l.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM hunters h WHERE h.id = l.hunter_id) THEN 'unknown_hunter'
  WHEN NOT EXISTS (SELECT 1 FROM treasures t WHERE t.id = l.treasure_id) THEN 'unknown_treasure'
  WHEN l.session_start IS NULL THEN 'missing_session_start'
  WHEN l.session_start > l.log_time THEN 'negative_duration' END AS problem
FROM logs l
"""

LATEST_REP_EXTRACT = """
SELECT DISTINCT ON (sales_rep_id) sales_rep_id, name, office, extract_date
FROM sales_reps ORDER BY sales_rep_id, extract_date DESC, name, office
"""

HUNTER_EXTRACT_DIFF = """
WITH d AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS i
           FROM (SELECT DISTINCT extract_date FROM hunters)),
h AS (SELECT DISTINCT ON (h.id, h.extract_date) h.*, d.i FROM hunters h JOIN d USING (extract_date)
      ORDER BY h.id, h.extract_date, h.first_name, h.last_name, h.number, h.street, h.city_city_id),
pairs AS (
  SELECT coalesce(c.id, p.id) AS id, coalesce(c.i, p.i + 1) AS i, c.id IS NOT NULL AS in_c,
         p.id IS NOT NULL AS in_p, c.number AS cn, p.number AS pn, c.street AS cs, p.street AS ps,
         c.city_city_id AS cc, p.city_city_id AS pc, c.first_name AS cf, p.first_name AS pf,
         c.last_name AS cl, p.last_name AS pl
  FROM h c FULL OUTER JOIN h p ON c.id = p.id AND c.i = p.i + 1)
SELECT pairs.id, d.extract_date, CASE
  WHEN NOT in_p THEN 'new' WHEN NOT in_c THEN 'gone'
  WHEN cn IS DISTINCT FROM pn OR cs IS DISTINCT FROM ps OR cc IS DISTINCT FROM pc THEN 'moved'
  WHEN cf IS DISTINCT FROM pf OR cl IS DISTINCT FROM pl THEN 'renamed' ELSE 'unchanged' END AS change_kind
FROM pairs JOIN d ON d.i = pairs.i
WHERE pairs.i >= 2
"""

_PROFILE_BASE = """
WITH e AS (SELECT max(extract_date) AS e FROM hunters),
u AS (SELECT DISTINCT ON (h.id) h.* FROM hunters h, e WHERE h.extract_date = e.e
      ORDER BY h.id, h.first_name, h.last_name, h.number, h.street, h.city_city_id),
logs AS (SELECT DISTINCT ON (id) * FROM treasure_log),
owners AS (SELECT DISTINCT owner_id FROM treasures WHERE owner_id IS NOT NULL),
place AS (SELECT c.city_id, c.city_name, k.name AS country_name FROM cities c
          LEFT JOIN countries k ON k.code = c.country_code)
"""

USER_PROFILE = _PROFILE_BASE + """,
f AS (SELECT l.hunter_id, count(*) AS n, min(l.log_time) AS first FROM logs l, e
      WHERE l.log_type = 2 AND l.log_time < e.e + INTERVAL 1 DAY GROUP BY l.hunter_id)
SELECT u.id AS user_id, u.first_name, u.last_name,
       concat_ws(' ', coalesce(u.number, ''), coalesce(u.street, ''), coalesce(p.city_name, ''),
                 coalesce(p.country_name, '')) AS address,
       f.n AS found_logs_no, f.first AS earliest_log_date,
       CASE WHEN f.n BETWEEN 1 AND 3 THEN 'Amateur' WHEN f.n BETWEEN 4 AND 10 THEN 'Professional'
            ELSE 'Pirate' END AS experience_level,
       CASE WHEN o.owner_id IS NOT NULL THEN 'Yes' ELSE 'No' END AS is_dedicator
FROM u JOIN f ON f.hunter_id = u.id LEFT JOIN place p ON p.city_id = u.city_city_id
LEFT JOIN owners o ON o.owner_id = u.id
"""

USER_PROFILE_ALL = _PROFILE_BASE + """,
f AS (SELECT l.hunter_id, count(*) AS n FROM logs l, e
      WHERE l.log_time < e.e + INTERVAL 1 DAY GROUP BY l.hunter_id)
SELECT u.id AS user_id, u.first_name, u.last_name, u.number, u.street, p.city_name, p.country_name,
       coalesce(f.n, 0) AS logs_no,
       CASE WHEN coalesce(f.n, 0) = 0 THEN 'Starter' WHEN f.n BETWEEN 1 AND 3 THEN 'Amateur'
            WHEN f.n BETWEEN 4 AND 10 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
       CASE WHEN o.owner_id IS NOT NULL THEN 1 ELSE 0 END AS is_dedicator
FROM u LEFT JOIN f ON f.hunter_id = u.id LEFT JOIN place p ON p.city_id = u.city_city_id
LEFT JOIN owners o ON o.owner_id = u.id
"""

ASSIGN_SURROGATE_KEYS = """
SELECT id, row_number() OVER (ORDER BY id) AS user_sk FROM (SELECT DISTINCT id FROM hunters)
"""

SALES_CANDIDATES_CTE = """
WITH loaded AS (SELECT DISTINCT order_id FROM rep_orders WHERE order_date < DATE '{c}'),
cand AS (SELECT DISTINCT ON (order_id) * FROM rep_orders
         WHERE order_id NOT IN (SELECT order_id FROM loaded)
         ORDER BY order_id, order_date ASC NULLS LAST, amount ASC NULLS LAST, customer_name ASC NULLS LAST),
cal AS (SELECT min(order_date) AS s FROM rep_orders),
active_reps AS (SELECT DISTINCT sales_rep_id FROM sales_reps),
judged AS (
  SELECT cand.*, CASE
    WHEN order_date IS NULL OR order_date < cal.s OR order_date > DATE '2040-01-01' THEN 'unknown_date'
    WHEN sales_rep_id NOT IN (SELECT sales_rep_id FROM active_reps) THEN 'unknown_rep' END AS reason,
    CAST(order_date - cal.s + 1 AS INTEGER) AS dim_date_sk
  FROM cand CROSS JOIN cal)
"""

SALES_FACT_REJECTS = SALES_CANDIDATES_CTE.format(c="2025-01-01") + """
SELECT order_id, reason FROM judged WHERE reason IS NOT NULL
"""

# A rep's active row always carries the office of the rep's latest extract: an unchanged office
# keeps the row, a changed one opens a row with the new office.
SALES_REVENUE_BY_OFFICE_QUARTER = SALES_CANDIDATES_CTE.format(c="0001-01-01") + """,
latest AS (SELECT DISTINCT ON (sales_rep_id) sales_rep_id, office FROM sales_reps
           ORDER BY sales_rep_id, extract_date DESC)
SELECT CAST(year(j.order_date) AS INTEGER) AS year,
       CAST((month(j.order_date) - 1) // 3 + 1 AS INTEGER) AS quarter, l.office,
       CAST(sum(j.amount) AS DECIMAL(28, 2)) AS revenue, count(*) AS orders
FROM judged j JOIN latest l USING (sales_rep_id)
WHERE j.reason IS NULL
GROUP BY 1, 2, 3
"""

# Heavy hitters are counted exactly: the 20 largest treasures holding at least 1% of the
# distinct found logs, ties broken by treasure id.
APPROX_TOP_TREASURES = """
WITH f AS (SELECT DISTINCT ON (id) treasure_id FROM treasure_log WHERE log_type = 2),
c AS (SELECT treasure_id, count(*) AS n FROM f GROUP BY treasure_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT treasure_id, CAST(n AS DOUBLE) AS est_finds FROM c, t
WHERE n >= total * 0.01
ORDER BY n DESC, treasure_id LIMIT 20
"""
