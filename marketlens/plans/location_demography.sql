-- Demographics per user location of the default country.
WITH users AS (
    SELECT * FROM demography
    WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
),
loc AS (
    SELECT id_location AS city_ok_id, count(*) AS user_cnt, sum(age) AS age_sum, count(age) AS age_n,
           count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
    FROM (SELECT *, CAST(((4 * (19417 - CAST(birth_date AS BIGINT))) - ((((4 * (19417 - CAST(birth_date AS BIGINT))) % 1461) + 1461) % 1461)) // 1461 AS INTEGER) AS age FROM users) AS u
    GROUP BY id_location
)
SELECT city_ok_id, CAST(user_cnt AS BIGINT) AS user_cnt, CASE WHEN age_n > 0 THEN CAST(sign(age_sum) * ((200 * abs(CAST(age_sum AS HUGEINT)) + age_n) // (2 * age_n)) AS DOUBLE) / 100 END AS age_avg,
       CAST(men_cnt AS BIGINT) AS men_cnt, CAST(women_cnt AS BIGINT) AS women_cnt,
       CAST((200 * CAST(men_cnt AS HUGEINT) + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 AS men_share, CAST((200 * CAST(women_cnt AS HUGEINT) + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 AS women_share
FROM loc
