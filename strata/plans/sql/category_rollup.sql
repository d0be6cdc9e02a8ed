, r AS (SELECT f.unidades, f.subtotal, p.categoria, p.subcategoria
        FROM fact f LEFT JOIN silver_productos p ON f.producto_id = p.producto_id)
SELECT 0 AS level, CAST(NULL AS VARCHAR) AS categoria, CAST(NULL AS VARCHAR) AS subcategoria,
       count(*) AS lines, CAST(sum(unidades) AS BIGINT) AS units, round(sum(subtotal), 2) AS sales FROM r
UNION ALL
SELECT 1, categoria, NULL, count(*), CAST(sum(unidades) AS BIGINT), round(sum(subtotal), 2) FROM r GROUP BY categoria
UNION ALL
SELECT 2, categoria, subcategoria, count(*), CAST(sum(unidades) AS BIGINT), round(sum(subtotal), 2)
FROM r GROUP BY categoria, subcategoria
