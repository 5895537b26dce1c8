-- Mean price per city and product.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
)
SELECT city_id, product_id, count(price) AS price_cnt,
       CASE WHEN count(price) > 0 THEN CAST(sum(price) AS DOUBLE) / count(price) END AS price_avg
FROM typed_prices WHERE city_id IS NOT NULL AND product_id IS NOT NULL GROUP BY city_id, product_id
