-- Accepted shop product rows.
WITH shop_product_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, description
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_product) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT product_id, description FROM shop_product_ok WHERE description IS NOT NULL
