SELECT l_orderkey, l_linenumber,
    count(*) AS n_rows, sum(l_quantity) AS quantity, max(l_shipdate) AS last_ship
FROM lineitem
GROUP BY ALL
