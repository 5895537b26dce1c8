-- Correlation of city prices with the age of users and the share of men.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s),
users AS (
    SELECT id_location, gender, floor((19417 - CAST(birth_date AS BIGINT)) / 365.25) AS age FROM demography
    WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
),
cities AS (
    SELECT city_rs_id AS city_id, avg(age) AS age, count(*) FILTER (gender = 1) / count(*) AS men
    FROM users JOIN (SELECT DISTINCT city_ok_id, city_rs_id FROM city_map) AS l ON l.city_ok_id = id_location
    GROUP BY city_rs_id HAVING count(age) > 0
),
means AS (
    SELECT city_id, product_id, CAST(sum(price) * 100 AS BIGINT) / count(*) AS mean
    FROM typed WHERE price IS NOT NULL AND product_id IS NOT NULL GROUP BY city_id, product_id
),
pairs AS (SELECT product_id, CASE WHEN age IS NOT NULL THEN mean END AS mean, age, men FROM means LEFT JOIN cities USING (city_id))
SELECT product_id, count(age) AS city_cnt,
       CASE WHEN count(DISTINCT mean) > 1 AND count(DISTINCT age) > 1 THEN corr(mean, age) END AS age_corr,
       CASE WHEN count(DISTINCT mean) > 1 AND count(DISTINCT men) > 1 THEN corr(mean, men) END AS men_corr
FROM pairs GROUP BY product_id
