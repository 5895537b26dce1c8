-- Cities whose mean price is above the mean of all prices.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
g AS (SELECT sum(price) AS gs, count(price) AS gn FROM typed_prices),
c AS (SELECT city_id, sum(price) AS s, count(price) AS n FROM typed_prices WHERE city_id IS NOT NULL GROUP BY city_id)
SELECT city_id, CAST(s AS DOUBLE) / n AS price_avg FROM c, g WHERE n > 0 AND s * gn > gs * n
