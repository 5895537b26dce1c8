-- Prefix counts over words of any alphabet.
SELECT substr(w, 1, 3) AS prefix, count(*) AS cnt
FROM (SELECT lower(unnest(regexp_extract_all(value, '\p{L}+'))) AS w FROM corpus) AS x
WHERE length(w) >= 3 GROUP BY 1
