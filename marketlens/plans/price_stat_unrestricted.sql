-- Price statistics of every product.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
stat AS (
    SELECT product_id, CAST(min(price) AS DECIMAL(18,2)) AS min_price, CAST(max(price) AS DECIMAL(18,2)) AS max_price,
           CASE WHEN count(price) > 0 THEN CAST(((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) * 0.01 AS DECIMAL(18,2)) END AS price_avg
    FROM typed_prices
    GROUP BY product_id
)
SELECT product_id, min_price, max_price, price_avg FROM stat
