-- Each product's mean price of every month that closed, 60 days after its end, before the last export.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
dated AS (
    SELECT DISTINCT obs_id, product_id, price, export_date, CAST(date_trunc('month', DATE '1970-01-01' + obs_date) AS DATE) AS month FROM typed
    WHERE price IS NOT NULL AND product_id IS NOT NULL AND obs_date IS NOT NULL AND export_date IS NOT NULL
),
closing AS (SELECT *, last_day(month) - DATE '1970-01-01' + 60 AS closes FROM dated)
SELECT product_id, month, count(*) AS price_cnt, CAST(((2 * CAST(sum(price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(18,2)) AS price_avg
FROM closing WHERE export_date <= closes AND closes < (SELECT max(export_date) FROM price_history) GROUP BY product_id, month
