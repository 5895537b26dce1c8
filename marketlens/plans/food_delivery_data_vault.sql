-- Keys, combinations of keys and sets of attributes in the order tables.
SELECT 'hub_customer' AS table_name, count(*) AS row_cnt FROM (SELECT c_custkey AS k FROM customer UNION SELECT o_custkey FROM orders) AS s WHERE k IS NOT NULL
UNION ALL SELECT 'hub_restaurant', count(*) FROM (SELECT s_suppkey AS k FROM supplier UNION SELECT l_suppkey FROM lineitem) AS s WHERE k IS NOT NULL
UNION ALL SELECT 'hub_dish', count(*) FROM (SELECT p_partkey AS k FROM part UNION SELECT l_partkey FROM lineitem) AS s WHERE k IS NOT NULL
UNION ALL SELECT 'hub_order', count(*) FROM (SELECT o_orderkey AS k FROM orders UNION SELECT l_orderkey FROM lineitem) AS s WHERE k IS NOT NULL
UNION ALL SELECT 'link_order_customer', count(*) FROM (SELECT DISTINCT o_orderkey, o_custkey FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL) AS s
UNION ALL SELECT 'link_order_dish', count(*) FROM (SELECT DISTINCT l_orderkey, l_suppkey, l_partkey FROM lineitem WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL) AS s
UNION ALL SELECT 'sat_customer', count(*) FROM (SELECT DISTINCT * FROM customer WHERE c_custkey IS NOT NULL) AS s
UNION ALL SELECT 'sat_restaurant', count(*) FROM (SELECT DISTINCT * FROM supplier WHERE s_suppkey IS NOT NULL) AS s
UNION ALL SELECT 'sat_dish', count(*) FROM (SELECT DISTINCT * FROM part WHERE p_partkey IS NOT NULL) AS s
UNION ALL SELECT 'sat_order', count(*) FROM (SELECT DISTINCT * EXCLUDE (o_custkey) FROM orders WHERE o_orderkey IS NOT NULL) AS s
UNION ALL SELECT 'sat_order_dish', count(*) FROM (SELECT DISTINCT * FROM lineitem WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL) AS s
