WITH ids AS (
    SELECT change_id::HUGEINT AS id, count(*) AS n, if(count(*) > 1, 'replayed', 'once') AS kind
    FROM record_log
    GROUP BY change_id
), placed AS (
    SELECT *,
        id - row_number() OVER (PARTITION BY kind ORDER BY id) AS island,
        lag(id) OVER (ORDER BY id) AS before
    FROM ids
)
SELECT min(id)::BIGINT AS first_id, max(id)::BIGINT AS last_id, kind, sum(n)::BIGINT AS n_rows
FROM placed
GROUP BY kind, island
UNION ALL
SELECT (before + 1)::BIGINT, (id - 1)::BIGINT, 'missing', 0 FROM placed WHERE id > before + 1
