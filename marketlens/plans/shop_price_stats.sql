-- Numeric shop price statistics per id.
WITH shop_price_ok AS (
    SELECT TRY_CAST(t AS BIGINT) AS product_id, price AS raw_price, replace(price, ',', '.') AS price
    FROM (SELECT *, trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM shop_price) AS s
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
v AS (SELECT product_id, CASE WHEN trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' AND trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '.' AND regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]*[.]?[0-9]*') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18,2)) END AS v FROM shop_price_ok)
SELECT product_id, count(v) AS price_cnt, CAST(min(v) AS DECIMAL(18,2)) AS min_price, CAST(max(v) AS DECIMAL(18,2)) AS max_price,
       CASE WHEN count(v) > 0 THEN CAST(((2 * CAST(sum(v) * 100 AS HUGEINT) + count(v)) // (2 * count(v))) * 0.01 AS DECIMAL(18,2)) END AS price_avg
FROM v GROUP BY product_id
