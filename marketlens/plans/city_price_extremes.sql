-- Cheapest and dearest product of every survey city name.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
crow AS (SELECT DISTINCT city_name, city_id FROM cities WHERE city_name IS NOT NULL
), pr AS (
    SELECT r.city_name, p.product_id, p.price FROM typed_prices AS p JOIN crow AS r ON p.city_id = r.city_id
), lo AS (
    SELECT city_name, product_id, price FROM (
        SELECT city_name, product_id, price, row_number() OVER (PARTITION BY city_name ORDER BY price, product_id) AS rn
        FROM pr WHERE price IS NOT NULL AND product_id IS NOT NULL) AS x WHERE rn = 1
), hi AS (
    SELECT city_name, product_id, price FROM (
        SELECT city_name, product_id, price, row_number() OVER (PARTITION BY city_name ORDER BY price DESC, product_id) AS rn
        FROM pr WHERE price IS NOT NULL AND product_id IS NOT NULL) AS x WHERE rn = 1
), pn AS (
    SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id
)
SELECT lo.city_name, pl.product_name AS cheapest_product_name, ph.product_name AS most_expensive_product_name,
       CAST(hi.price - lo.price AS DECIMAL(18,2)) AS price_difference
FROM lo
JOIN hi ON hi.city_name = lo.city_name
LEFT JOIN pn AS pl ON pl.product_id = lo.product_id
LEFT JOIN pn AS ph ON ph.product_id = hi.product_id
