-- Occurrences of every word.
SELECT lower(w) AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]+')) AS w FROM corpus) AS x GROUP BY 1
