-- Ids on several rows with their distinct versions.
WITH v AS (
    SELECT id, count(*) AS copies FROM demography WHERE id IS NOT NULL
    GROUP BY id, create_date, birth_date, gender, id_country, id_location, login_region
)
SELECT id, CAST(sum(copies) AS BIGINT) AS row_cnt, count(*) AS version_cnt FROM v GROUP BY id HAVING sum(copies) >= 2
