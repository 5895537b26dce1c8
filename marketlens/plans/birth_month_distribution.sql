-- Users per birth month, NULL month for NULL birth dates.
SELECT CAST(month(DATE '1970-01-01' + birth_date) AS INTEGER) AS month, count(*) AS cnt FROM demography GROUP BY 1 ORDER BY month ASC NULLS FIRST
