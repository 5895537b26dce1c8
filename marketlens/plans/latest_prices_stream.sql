-- The latest observed price of each product in each city.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_id, product_id ORDER BY obs_date DESC, obs_id DESC) AS place
    FROM typed WHERE price IS NOT NULL AND city_id IS NOT NULL AND product_id IS NOT NULL AND obs_date IS NOT NULL
)
SELECT city_id, product_id, DATE '1970-01-01' + obs_date AS obs_date, price FROM ranked WHERE place = 1
