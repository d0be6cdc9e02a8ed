, known AS (SELECT *, row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, estado DESC NULLS LAST,
                  fecha_envio DESC NULLS LAST, fecha_entrega DESC NULLS LAST, factura ASC NULLS LAST) AS rn
                  FROM typed_purchases WHERE venta_id IS NOT NULL AND CAST(recibido AS DATE) <= DATE '2025-06-30')
SELECT venta_id, factura, estado, fecha_entrega, CAST(DATE '2025-06-30' - fecha_entrega AS INTEGER) AS days_overdue
FROM known WHERE rn = 1 AND estado IS DISTINCT FROM 5 AND fecha_envio IS NULL AND fecha_entrega < DATE '2025-06-30'
