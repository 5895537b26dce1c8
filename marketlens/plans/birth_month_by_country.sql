-- Users per country name and birth month.
WITH cn AS (SELECT DISTINCT country_id, name AS country_name FROM countries)
SELECT cn.country_name, CAST(month(DATE '1970-01-01' + birth_date) AS INTEGER) AS month, count(*) AS cnt
FROM demography AS d LEFT JOIN cn ON d.id_country = cn.country_id
GROUP BY 1, 2
