-- Users of the default country per age.
WITH users AS (
    SELECT * FROM demography
    WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
)
SELECT CAST(((4 * (19417 - CAST(birth_date AS BIGINT))) - ((((4 * (19417 - CAST(birth_date AS BIGINT))) % 1461) + 1461) % 1461)) // 1461 AS INTEGER) AS age, count(*) AS cnt FROM users GROUP BY 1
