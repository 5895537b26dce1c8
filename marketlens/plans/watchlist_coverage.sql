-- Survey coverage of each watchlist product.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
),
watch AS (SELECT DISTINCT product_id FROM watchlist WHERE product_id IS NOT NULL)
SELECT w.product_id,
       (SELECT min(product_name) FROM products AS p WHERE p.product_id = w.product_id) AS product_name,
       (SELECT count(DISTINCT city_id) FROM typed_prices AS t WHERE t.product_id = w.product_id AND t.price IS NOT NULL) AS city_cnt,
       (SELECT count(*) FROM typed_prices AS t WHERE t.product_id = w.product_id AND t.price IS NOT NULL) AS price_rows
FROM watch AS w
