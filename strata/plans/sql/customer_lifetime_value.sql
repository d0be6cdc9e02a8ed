SELECT cliente_id, min(fecha_orden) AS first_order, max(fecha_orden) AS last_order,
       count(DISTINCT factura) AS invoices, round(sum(subtotal), 2) AS sales,
       CASE WHEN count(DISTINCT factura) > 0 THEN sum(subtotal) / count(DISTINCT factura) END AS avg_ticket,
       CAST(count(DISTINCT tipo_compra) AS INTEGER) AS channels
FROM fact WHERE cliente_id IS NOT NULL GROUP BY cliente_id
