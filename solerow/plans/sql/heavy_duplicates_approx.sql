SELECT event_uid, count(*) AS n_rows, (SELECT count(*) FROM deliveries) AS n_total
FROM deliveries
GROUP BY event_uid
HAVING 1000 * count(*) > (SELECT count(*) FROM deliveries)
