-- The pipeline returns the stored third report.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
watch AS (SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL),
stat AS (
    SELECT product_id, CAST(min(price) AS DECIMAL(18,2)) AS min_price, CAST(max(price) AS DECIMAL(18,2)) AS max_price,
           CASE WHEN count(price) > 0 THEN CAST(((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) * 0.01 AS DECIMAL(18,2)) END AS price_avg
    FROM typed_prices WHERE product_id IN (SELECT product_id FROM watch)
    GROUP BY product_id
),
city_means AS (
    SELECT city_id, product_id, sum(price) AS s, count(price) AS n
    FROM typed_prices
    WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND product_id IN (SELECT product_id FROM watch)
    GROUP BY city_id, product_id
    HAVING count(price) > 0
),
above AS (
    SELECT m.city_id, m.product_id, CAST(m.s AS DOUBLE) / m.n AS city_avg, st.price_avg
    FROM city_means AS m JOIN stat AS st ON m.product_id = st.product_id
    WHERE m.s > st.price_avg * m.n
),
users AS (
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
    JOIN (SELECT DISTINCT city_name, city_id FROM cities WHERE city_id IN (SELECT city_id FROM above)) AS c ON cm.city_rs_id = c.city_id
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
),
crow AS (SELECT DISTINCT city_name, city_id FROM cities WHERE city_name IN (SELECT city_name FROM extreme WHERE city_name IS NOT NULL)
), pr AS (
    SELECT r.city_name, p.product_id, p.price FROM typed_prices AS p JOIN crow AS r ON p.city_id = r.city_id
), has AS (SELECT DISTINCT city_name FROM pr), lo AS (
    SELECT city_name, product_id, price FROM (
        SELECT city_name, product_id, price, row_number() OVER (PARTITION BY city_name ORDER BY price, product_id) AS rn
        FROM pr WHERE price IS NOT NULL AND product_id IS NOT NULL) AS x WHERE rn = 1
), hi AS (
    SELECT city_name, product_id, price FROM (
        SELECT city_name, product_id, price, row_number() OVER (PARTITION BY city_name ORDER BY price DESC, product_id) AS rn
        FROM pr WHERE price IS NOT NULL AND product_id IS NOT NULL) AS x WHERE rn = 1
), pn AS (
    SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id
)
SELECT h0.city_name, pl.product_name AS cheapest_product_name, ph.product_name AS most_expensive_product_name,
       CAST(hi.price - lo.price AS DECIMAL(18,2)) AS price_difference
FROM has AS h0
LEFT JOIN lo ON lo.city_name = h0.city_name
LEFT JOIN hi ON hi.city_name = h0.city_name
LEFT JOIN pn AS pl ON pl.product_id = lo.product_id
LEFT JOIN pn AS ph ON ph.product_id = hi.product_id
