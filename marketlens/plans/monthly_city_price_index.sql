-- Price level of each city per month against January 2021, and its change.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
used AS (
    SELECT DISTINCT obs_id, city_id, product_id, CAST(date_trunc('month', DATE '1970-01-01' + obs_date) AS DATE) AS month, price FROM typed
    WHERE price > 0 AND city_id IS NOT NULL AND obs_date IS NOT NULL AND product_id IN (SELECT product_id FROM watchlist)
),
means AS (SELECT city_id, product_id, month, CAST(sum(price) AS DOUBLE) / count(*) AS mean FROM used GROUP BY ALL),
base AS (SELECT product_id, CAST(sum(price) AS DOUBLE) / count(*) AS mean FROM used WHERE month = DATE '2021-01-01' GROUP BY ALL)
SELECT m.city_id, m.month, count(*) AS product_cnt, avg(m.mean / b.mean) AS price_index, avg(m.mean / p.mean) AS price_change
FROM means AS m LEFT JOIN base AS b USING (product_id)
LEFT JOIN means AS p ON p.city_id = m.city_id AND p.product_id = m.product_id AND p.month + INTERVAL 1 MONTH = m.month
GROUP BY m.city_id, m.month
