-- Word occurrences by their first three letters.
WITH pc AS (
    SELECT lower(substr(w, 1, 3)) AS prefix, count(*) AS cnt
    FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]+')) AS w FROM corpus) AS x
    WHERE length(w) >= 3 GROUP BY 1
)
SELECT prefix, cnt FROM pc
