-- Ordered dishes delivered within 60 days of their order.
SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS dish_id, l_suppkey AS restaurant_id, o_custkey AS customer_id,
       CAST(o_orderdate AS DATE) AS order_date, CAST(l_shipdate AS DATE) AS delivery_date, CAST(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) AS INTEGER) AS days_taken
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) BETWEEN 0 AND 60
