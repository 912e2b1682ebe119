"""DataFrame-to-DataFrame operators.

All operators follow these conventions:

* Key comparisons are null-safe, including in joins, and strings are compared exactly.
* Nulls in an ordering column rank last, whether selecting the latest or the first row.
* ``order_by`` must define a total order over a key's distinct rows. File order is never used.
* Data may be skewed: one key, or one group of identical rows, may be a large share of the table.
* Column names that start with two underscores are reserved for intermediate results.
"""
