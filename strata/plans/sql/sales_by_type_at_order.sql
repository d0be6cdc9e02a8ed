, por_dia AS (
  SELECT cliente_id, fecha_orden, tipo_cliente, tipo_documento FROM typed_purchases
  WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cliente_id, fecha_orden ORDER BY venta_id DESC NULLS LAST, nombre_completo ASC NULLS LAST,
                             tipo_cliente ASC NULLS LAST, num_documento ASC NULLS LAST) = 1
)
SELECT f.periodo, d.tipo_cliente, d.tipo_documento, count(*) AS lines, count(DISTINCT f.factura) AS invoices,
       round(sum(f.subtotal), 2) AS sales
FROM fact f LEFT JOIN por_dia d ON f.cliente_id = d.cliente_id AND f.fecha_orden = d.fecha_orden
GROUP BY ALL
