-- Exhaustive enumeration of sets of up to four products (Apriori pruning by
-- frequent single products); a test checks that no larger set is frequent.
, b AS (SELECT DISTINCT factura, producto_id FROM fact WHERE factura IS NOT NULL AND producto_id IS NOT NULL),
t AS (SELECT 0.005 * count(DISTINCT factura) AS min_count FROM b),
f1 AS (SELECT producto_id FROM b GROUP BY producto_id HAVING count(*) >= (SELECT min_count FROM t)),
bf AS (SELECT b.* FROM b JOIN f1 USING (producto_id)),
s1 AS (SELECT [producto_id] AS items, count(*) AS baskets FROM bf GROUP BY producto_id),
s2 AS (SELECT [x.producto_id, y.producto_id] AS items, count(*) AS baskets
       FROM bf x JOIN bf y ON x.factura = y.factura AND x.producto_id < y.producto_id
       GROUP BY x.producto_id, y.producto_id HAVING count(*) >= (SELECT min_count FROM t)),
s3 AS (SELECT [x.producto_id, y.producto_id, z.producto_id] AS items, count(*) AS baskets
       FROM bf x JOIN bf y ON x.factura = y.factura AND x.producto_id < y.producto_id
       JOIN bf z ON z.factura = x.factura AND y.producto_id < z.producto_id
       GROUP BY x.producto_id, y.producto_id, z.producto_id HAVING count(*) >= (SELECT min_count FROM t)),
s4 AS (SELECT [x.producto_id, y.producto_id, z.producto_id, w.producto_id] AS items, count(*) AS baskets
       FROM bf x JOIN bf y ON x.factura = y.factura AND x.producto_id < y.producto_id
       JOIN bf z ON z.factura = x.factura AND y.producto_id < z.producto_id
       JOIN bf w ON w.factura = x.factura AND z.producto_id < w.producto_id
       GROUP BY x.producto_id, y.producto_id, z.producto_id, w.producto_id HAVING count(*) >= (SELECT min_count FROM t))
SELECT items, CAST(len(items) AS INTEGER) AS size, baskets FROM s1
UNION ALL SELECT items, CAST(len(items) AS INTEGER), baskets FROM s2
UNION ALL SELECT items, CAST(len(items) AS INTEGER), baskets FROM s3
UNION ALL SELECT items, CAST(len(items) AS INTEGER), baskets FROM s4
