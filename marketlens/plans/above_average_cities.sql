-- Cities above average on a watchlist product.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
watch AS (SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL),
stat AS (
    SELECT product_id, CAST(min(price) AS DECIMAL(18,2)) AS min_price, CAST(max(price) AS DECIMAL(18,2)) AS max_price,
           CASE WHEN count(price) > 0 THEN CAST(((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) * 0.01 AS DECIMAL(18,2)) END AS price_avg
    FROM typed_prices WHERE product_id IN (SELECT product_id FROM watch)
    GROUP BY product_id
),
city_means AS (
    SELECT city_id, product_id, sum(price) AS s, count(price) AS n
    FROM typed_prices
    WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND product_id IN (SELECT product_id FROM watch)
    GROUP BY city_id, product_id
    HAVING count(price) > 0
),
above AS (
    SELECT m.city_id, m.product_id, CAST(m.s AS DOUBLE) / m.n AS city_avg, st.price_avg
    FROM city_means AS m JOIN stat AS st ON m.product_id = st.product_id
    WHERE m.s > st.price_avg * m.n
)
SELECT DISTINCT city_id FROM above
