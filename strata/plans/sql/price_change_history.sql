SELECT d.producto_id, d.precio_unitario, min(c.fecha_orden) AS first_date, max(c.fecha_orden) AS last_date,
       count(*) AS lines
FROM silver_compras c JOIN silver_detalles d ON c.factura = d.factura
WHERE d.precio_unitario IS NOT NULL AND c.fecha_orden IS NOT NULL
GROUP BY d.producto_id, d.precio_unitario
