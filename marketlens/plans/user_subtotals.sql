-- Users by country, gender and birth month, with every subtotal.
WITH users AS (
    SELECT name AS country_name, gender, CAST(month(DATE '1970-01-01' + birth_date) AS INTEGER) AS month
    FROM demography LEFT JOIN (SELECT DISTINCT * FROM countries) AS c ON country_id = id_country
)
SELECT grouping(country_name) = 0 AS by_country, grouping(gender) = 0 AS by_gender, grouping(month) = 0 AS by_month, country_name, gender, month, count(*) AS user_cnt
FROM users GROUP BY CUBE (country_name, gender, month)
