-- Users of the default country per login region.
SELECT login_region, count(*) AS user_cnt
FROM demography
WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')
GROUP BY login_region
