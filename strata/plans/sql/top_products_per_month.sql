, g AS (SELECT periodo, producto_id, CAST(sum(unidades) AS BIGINT) AS units, round(sum(subtotal), 2) AS sales
        FROM fact WHERE periodo IS NOT NULL AND unidades IS NOT NULL GROUP BY periodo, producto_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY periodo ORDER BY units DESC, producto_id ASC) AS INTEGER) AS position
      FROM g)
SELECT r.periodo, r.position, r.producto_id, p.producto, r.units, r.sales
FROM r LEFT JOIN silver_productos p ON r.producto_id = p.producto_id WHERE r.position <= 10
