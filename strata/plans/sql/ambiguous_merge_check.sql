, v AS (SELECT detalle_id, factura, oferta_id, producto_id, producto, unidades, precio_unitario, subtotal,
               count(*) AS n
        FROM silver_detalles WHERE detalle_id IS NOT NULL GROUP BY ALL)
SELECT detalle_id, sum(n) AS source_rows, count(*) = 1 AS identical FROM v GROUP BY detalle_id HAVING sum(n) >= 2
