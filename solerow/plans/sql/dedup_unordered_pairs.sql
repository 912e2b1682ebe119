SELECT least(from_user_id, to_user_id) AS low_id,
    greatest(from_user_id, to_user_id) AS high_id,
    first(merge_id ORDER BY merged_ts, merge_id) AS first_merge_id,
    count(*) AS n_rows,
    count(DISTINCT from_user_id) = 2 AS both_ways
FROM user_merges
WHERE from_user_id <> to_user_id
GROUP BY low_id, high_id
