-- Rows per id on each side of the shop join.
WITH shop_product_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, description
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_product) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
shop_price_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, price AS raw_price, replace(price, ',', '.') AS price
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_price) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
a AS (SELECT product_id, count(*) AS n FROM shop_product_ok WHERE description IS NOT NULL GROUP BY 1),
b AS (SELECT product_id, count(*) AS n FROM shop_price_ok WHERE price IS NOT NULL GROUP BY 1)
SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.n, 0) AS product_rows,
       coalesce(b.n, 0) AS price_rows, coalesce(a.n, 0) * coalesce(b.n, 0) AS pairs
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
