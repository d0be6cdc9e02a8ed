, p AS (SELECT producto, categoria, subcategoria, count(*) AS lines FROM typed_lines WHERE producto IS NOT NULL
        GROUP BY 1, 2, 3),
m AS (SELECT producto FROM p GROUP BY producto HAVING count(*) >= 2)
SELECT p.producto, p.categoria, p.subcategoria, p.lines,
       (p.categoria IS NOT DISTINCT FROM k.categoria AND p.subcategoria IS NOT DISTINCT FROM k.subcategoria) AS kept
FROM p JOIN m ON p.producto = m.producto LEFT JOIN silver_productos k ON p.producto = k.producto
