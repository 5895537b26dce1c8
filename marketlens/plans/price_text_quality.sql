-- Missing and unreadable price text per city.
WITH typed_prices AS (
    SELECT city_id, product_id, price AS price_text, CASE WHEN t <> '' AND t <> '.' AND regexp_full_match(t, '[0-9]*[.]?[0-9]*') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT *, trim(replace(price, ',', '.'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM prices) AS s
)
SELECT city_id, count(*) AS row_cnt, count(*) FILTER (WHERE price_text IS NULL) AS missing_cnt,
       count(*) FILTER (WHERE price_text IS NOT NULL AND price IS NULL) AS unreadable_cnt,
       count(*) FILTER (WHERE price IS NOT NULL AND contains(price_text, ',')) AS comma_cnt
FROM typed_prices GROUP BY city_id
