-- Each product's price in each city as periods of unchanged price.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
daily AS (
    SELECT DISTINCT city_id, product_id, obs_date, arg_max(price, obs_id) OVER (PARTITION BY city_id, product_id, obs_date) AS price FROM typed
    WHERE price IS NOT NULL AND city_id IS NOT NULL AND product_id IS NOT NULL AND obs_date IS NOT NULL AND obs_date <> 0
),
-- A day starts a period if the observed day before it had another price, or there was none.
starts AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY city_id, product_id ORDER BY obs_date) AS next_start FROM (
        SELECT *, lag(price) OVER (PARTITION BY city_id, product_id ORDER BY obs_date) AS before FROM daily
    ) AS d WHERE before IS NULL OR before <> price
)
SELECT s.city_id, s.product_id, DATE '1970-01-01' + s.obs_date AS valid_from, DATE '1970-01-01' + (s.next_start - 1) AS valid_to, s.price, count(*) AS observed_days
FROM starts AS s JOIN daily AS d ON d.city_id = s.city_id AND d.product_id = s.product_id AND d.obs_date >= s.obs_date AND (s.next_start IS NULL OR d.obs_date < s.next_start)
GROUP BY s.city_id, s.product_id, s.obs_date, s.next_start, s.price
