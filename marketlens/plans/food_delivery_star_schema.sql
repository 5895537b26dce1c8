-- One fact per line item, with -1 for unknown customers, restaurants and dishes.
SELECT l_orderkey AS order_id, l_linenumber AS line_number, CAST(o_orderdate AS DATE) AS order_date,
       coalesce(c_custkey, -1) AS customer_id, coalesce(s_suppkey, -1) AS restaurant_id, coalesce(p_partkey, -1) AS dish_id,
       l_quantity AS quantity, l_extendedprice AS amount
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN supplier ON s_suppkey = l_suppkey LEFT JOIN part ON p_partkey = l_partkey
