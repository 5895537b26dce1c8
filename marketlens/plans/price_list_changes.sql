-- Prices added, changed and withdrawn between the lists of 2022-02-28 and 2023-02-27.
WITH typed AS (SELECT *, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price FROM (SELECT * EXCLUDE (price), trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM price_history) AS s),
dates AS (SELECT * FROM (VALUES ('old', DATE '2022-02-28' - DATE '1970-01-01'), ('new', DATE '2023-02-27' - DATE '1970-01-01')) AS v(list, day)),
lists AS (
    SELECT list, city_id, product_id, price FROM (
        SELECT *, row_number() OVER (PARTITION BY list, city_id, product_id ORDER BY obs_date DESC, obs_id DESC) AS place
        FROM typed JOIN dates ON export_date <= day AND obs_date BETWEEN day - 180 AND day
        WHERE price IS NOT NULL AND city_id IS NOT NULL AND product_id IS NOT NULL
    ) AS r WHERE place = 1
),
a AS (SELECT * FROM lists WHERE list = 'old'), b AS (SELECT * FROM lists WHERE list = 'new')
SELECT coalesce(a.city_id, b.city_id) AS city_id, coalesce(a.product_id, b.product_id) AS product_id,
       CASE WHEN a.price IS NULL THEN 'added' WHEN b.price IS NULL THEN 'withdrawn' ELSE 'changed' END AS change, a.price AS old_price, b.price AS new_price
FROM a FULL JOIN b ON a.city_id = b.city_id AND a.product_id = b.product_id
WHERE a.price IS DISTINCT FROM b.price
