, c AS (SELECT producto_id, count(*) AS lines FROM fact GROUP BY producto_id)
SELECT producto_id, lines FROM c WHERE lines > 0.01 * (SELECT count(*) FROM fact)
