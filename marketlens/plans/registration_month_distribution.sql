-- Users per registration year and month (UTC).
WITH d AS (SELECT DATE '1970-01-01' + CAST(create_date // 86400000 AS INTEGER) AS day FROM demography)
SELECT CAST(year(day) AS INTEGER) AS reg_year, CAST(month(day) AS INTEGER) AS reg_month, count(*) AS cnt
FROM d GROUP BY 1, 2
