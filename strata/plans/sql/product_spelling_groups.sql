, usados AS (
  SELECT p.producto_id, p.producto, regexp_replace(lower(nfc_normalize(p.producto)), '\s+', ' ', 'g') AS articulo, count(d.producto_id) AS lines
  FROM silver_productos p LEFT JOIN silver_detalles d ON d.producto_id = p.producto_id GROUP BY ALL
)
SELECT producto_id, producto, first(producto_id) OVER (PARTITION BY articulo ORDER BY lines DESC, producto_id) AS main_id, lines
FROM usados QUALIFY count(*) OVER (PARTITION BY articulo) > 1
