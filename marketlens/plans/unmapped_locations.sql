-- Locations without a crosswalk entry.
SELECT id_location, count(*) AS user_cnt FROM demography
WHERE id_location IS NOT NULL AND id_location NOT IN (SELECT city_ok_id FROM city_map)
GROUP BY id_location
