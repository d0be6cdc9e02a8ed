, g AS (SELECT cliente_id, max(fecha_orden) AS last_order, count(DISTINCT factura) AS invoices,
               round(sum(subtotal), 2) AS sales
        FROM fact WHERE cliente_id IS NOT NULL AND fecha_orden <= DATE '2025-06-30' GROUP BY cliente_id)
SELECT * FROM g WHERE invoices >= 2 AND date_diff('day', last_order, DATE '2025-06-30') > 90
