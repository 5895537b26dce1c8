-- Every description with every price of its id.
WITH shop_product_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, description
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_product) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
shop_price_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, price AS raw_price, replace(price, ',', '.') AS price
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_price) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT a.product_id, a.description, b.price
FROM shop_product_ok AS a JOIN shop_price_ok AS b ON a.product_id = b.product_id
WHERE a.description IS NOT NULL AND b.price IS NOT NULL
