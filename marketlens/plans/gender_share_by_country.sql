-- Users, men and women with shares per country name.
WITH cn AS (SELECT DISTINCT country_id, name AS country_name FROM countries),
g AS (
    SELECT cn.country_name, count(*) AS user_cnt, count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
    FROM demography AS d LEFT JOIN cn ON d.id_country = cn.country_id
    GROUP BY 1
)
SELECT country_name, CAST(user_cnt AS BIGINT) AS user_cnt, CAST(men_cnt AS BIGINT) AS men_cnt,
       CAST(women_cnt AS BIGINT) AS women_cnt, CAST((200 * CAST(men_cnt AS HUGEINT) + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 AS men_share,
       CAST((200 * CAST(women_cnt AS HUGEINT) + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 AS women_share
FROM g
