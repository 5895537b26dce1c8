-- The ten most frequent prefixes.
WITH pc AS (
    SELECT lower(substr(w, 1, 3)) AS prefix, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]+')) AS w FROM corpus) AS x
    WHERE length(w) >= 3 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, prefix) AS INTEGER) AS rank, prefix, cnt
FROM pc QUALIFY rank <= 10
