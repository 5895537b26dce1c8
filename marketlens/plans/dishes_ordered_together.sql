-- Pairs of dishes that two or more orders hold, with their lift.
WITH held AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS dish FROM lineitem WHERE l_partkey IS NOT NULL),
dishes AS (SELECT dish, count(*) AS orders FROM held GROUP BY dish),
pairs AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS order_cnt FROM held AS a JOIN held AS b ON a.o = b.o AND a.dish < b.dish GROUP BY ALL HAVING count(*) >= 2)
SELECT dish_a, dish_b, order_cnt, CAST(order_cnt AS DOUBLE) * (SELECT count(DISTINCT o) FROM held) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs JOIN dishes AS x ON x.dish = dish_a JOIN dishes AS y ON y.dish = dish_b
