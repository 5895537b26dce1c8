-- Prices further than one and a half times the distance of the quartiles from them.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s),
placed AS (
    SELECT city_id, product_id, price, row_number() OVER (PARTITION BY city_id, product_id ORDER BY price) AS place, count(*) OVER (PARTITION BY city_id, product_id) AS n
    FROM typed WHERE price IS NOT NULL AND city_id IS NOT NULL AND product_id IS NOT NULL
),
quartiles AS (
    SELECT city_id, product_id, min(price) FILTER (4 * place >= n) AS lower, min(price) FILTER (4 * place >= 3 * n) AS upper FROM placed GROUP BY ALL
),
limits AS (SELECT city_id, product_id, lower - (upper - lower) * 1.5 AS low_limit, upper + (upper - lower) * 1.5 AS high_limit FROM quartiles)
SELECT city_id, product_id, price, low_limit, high_limit FROM placed JOIN limits USING (city_id, product_id) WHERE price < low_limit OR price > high_limit
