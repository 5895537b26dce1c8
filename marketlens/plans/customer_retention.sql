-- Customers of each first month who ordered in each later month.
WITH months AS (SELECT DISTINCT o_custkey AS customer, CAST(date_trunc('month', o_orderdate) AS DATE) AS month FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
customers AS (SELECT customer, min(month) AS first_month FROM months GROUP BY customer),
begun AS (SELECT first_month, count(*) AS customer_cnt FROM customers GROUP BY first_month),
grid AS (SELECT first_month, customer_cnt, CAST(unnest(range(date_diff('month', first_month, (SELECT max(month) FROM months)) + 1)) AS INTEGER) AS months_later FROM begun)
SELECT g.first_month, months_later, customer_cnt, count(m.customer) AS active_cnt, count(m.customer) / customer_cnt AS retention
FROM grid AS g LEFT JOIN (SELECT * FROM months JOIN customers USING (customer)) AS m
ON m.first_month = g.first_month AND date_diff('month', m.first_month, m.month) = months_later
GROUP BY g.first_month, months_later, customer_cnt
