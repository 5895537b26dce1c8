-- The latest price of each watchlist product in a user's city before the day of registration.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
seen AS (
    SELECT DISTINCT city_id, product_id, obs_date, arg_max(price, obs_id) OVER (PARTITION BY city_id, product_id, obs_date) AS price FROM typed
    WHERE price IS NOT NULL AND city_id IS NOT NULL AND obs_date IS NOT NULL AND obs_date <> 0 AND product_id IN (SELECT product_id FROM watchlist)
),
users AS (
    SELECT DISTINCT id AS user_id, CAST(floor(create_date / 86400000) AS INTEGER) AS day, city_rs_id AS city_id
    FROM demography JOIN city_map ON city_ok_id = id_location WHERE id IS NOT NULL AND create_date IS NOT NULL
),
pairs AS (SELECT user_id, day, city_id, product_id FROM users JOIN (SELECT DISTINCT city_id, product_id FROM seen) AS p USING (city_id))
SELECT p.user_id, DATE '1970-01-01' + p.day AS registered_on, p.city_id, p.product_id, DATE '1970-01-01' + s.obs_date AS obs_date, s.price
FROM pairs AS p ASOF JOIN seen AS s ON s.city_id = p.city_id AND s.product_id = p.product_id AND p.day > s.obs_date
