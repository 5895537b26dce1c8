-- Survey cities with their mapped location ids.
SELECT c.city_name, c.city_id, m.city_ok_id
FROM (SELECT DISTINCT city_name, city_id FROM cities) AS c
LEFT JOIN (SELECT DISTINCT city_ok_id, city_rs_id FROM city_map) AS m ON m.city_rs_id = c.city_id
