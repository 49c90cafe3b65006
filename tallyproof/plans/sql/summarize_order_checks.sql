SELECT 'duplicate_line_key' AS check_name, count(*) AS failing_rows
FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
UNION ALL
SELECT 'missing_order_field', count(*) FROM orders WHERE o_custkey IS NULL OR o_orderdate IS NULL
UNION ALL
SELECT 'quantity_out_of_range', count(*)
FROM lineitem
WHERE NOT isnan(l_quantity) AND (l_quantity <= 0 OR l_quantity > 40)
UNION ALL
SELECT 'negative_balance', count(*) FROM customer WHERE c_acctbal < 0
UNION ALL
SELECT 'price_mismatch', count(*)
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE abs(l_extendedprice - l_quantity * p_retailprice) > 0.02
    AND NOT isnan(l_extendedprice - l_quantity * p_retailprice)
UNION ALL
SELECT 'shipped_before_ordered', count(*)
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE l_shipdate < o_orderdate
UNION ALL
SELECT 'line_without_order', count(*) FROM lineitem ANTI JOIN orders ON o_orderkey = l_orderkey
UNION ALL
SELECT 'order_without_lines', count(*) FROM orders ANTI JOIN lineitem ON o_orderkey = l_orderkey
UNION ALL
SELECT 'unknown_event_type', count(*) FROM events WHERE event_type NOT IN ('click', 'purchase', 'signup', 'view')
