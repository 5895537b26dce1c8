-- Users of the default country with their age on the default date.
WITH users AS (
    SELECT * FROM demography
    WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
)
SELECT id, id_location, gender, CAST(((4 * (19417 - CAST(birth_date AS BIGINT))) - ((((4 * (19417 - CAST(birth_date AS BIGINT))) % 1461) + 1461) % 1461)) // 1461 AS INTEGER) AS age FROM users
