-- Extreme cities of the unrestricted second report.
WITH users AS (
    SELECT * FROM demography
    WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
),
loc AS (
    SELECT id_location AS city_ok_id, count(*) AS user_cnt, sum(age) AS age_sum, count(age) AS age_n,
           count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
    FROM (SELECT *, CAST(((4 * (19417 - CAST(birth_date AS BIGINT))) - ((((4 * (19417 - CAST(birth_date AS BIGINT))) % 1461) + 1461) % 1461)) // 1461 AS INTEGER) AS age FROM users) AS u
    GROUP BY id_location
),
names AS (
    SELECT DISTINCT cm.city_ok_id, c.city_name
    FROM (SELECT DISTINCT city_ok_id, city_rs_id FROM city_map) AS cm
    JOIN (SELECT DISTINCT city_name, city_id FROM cities ) AS c ON cm.city_rs_id = c.city_id
),
ok_dem AS (
    SELECT n.city_name, CAST(l.user_cnt AS BIGINT) AS user_cnt, CASE WHEN l.age_n > 0 THEN CAST(sign(l.age_sum) * ((200 * abs(CAST(l.age_sum AS HUGEINT)) + l.age_n) // (2 * l.age_n)) AS DOUBLE) / 100 END AS age_avg,
           CAST(l.men_cnt AS BIGINT) AS men_cnt, CAST(l.women_cnt AS BIGINT) AS women_cnt,
           CAST((200 * CAST(l.men_cnt AS HUGEINT) + l.user_cnt) // (2 * l.user_cnt) AS DOUBLE) / 100 AS men_share, CAST((200 * CAST(l.women_cnt AS HUGEINT) + l.user_cnt) // (2 * l.user_cnt) AS DOUBLE) / 100 AS women_share
    FROM loc AS l JOIN names AS n ON l.city_ok_id = n.city_ok_id
),
crit AS (
    SELECT * FROM (VALUES ('min_age_avg', 1), ('max_age_avg', 2), ('max_men_share', 3), ('max_women_share', 4)) AS c(criterion, pos)
), measures AS (
    SELECT 'min_age_avg' AS criterion, city_name, age_avg AS m FROM ok_dem
    UNION ALL SELECT 'max_age_avg', city_name, -age_avg FROM ok_dem
    UNION ALL SELECT 'max_men_share', city_name, -men_share FROM ok_dem
    UNION ALL SELECT 'max_women_share', city_name, -women_share FROM ok_dem
), best AS (
    SELECT criterion, city_name, row_number() OVER (PARTITION BY criterion ORDER BY m, city_name) AS rn
    FROM measures WHERE city_name IS NOT NULL AND m IS NOT NULL
), extreme AS (
    SELECT c.criterion, b.city_name, c.pos
    FROM crit AS c LEFT JOIN best AS b ON b.criterion = c.criterion AND b.rn = 1
)
SELECT criterion, city_name FROM extreme
