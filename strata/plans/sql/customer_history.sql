, por_dia AS (
  SELECT * FROM typed_purchases WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cliente_id, fecha_orden ORDER BY venta_id DESC NULLS LAST, nombre_completo ASC NULLS LAST,
                             tipo_cliente ASC NULLS LAST, num_documento ASC NULLS LAST) = 1
), cambios AS (
  SELECT *, row(tipo_documento, num_documento, nombre_completo, tipo_cliente) AS valores,
         lag(row(tipo_documento, num_documento, nombre_completo, tipo_cliente)) OVER (PARTITION BY cliente_id ORDER BY fecha_orden) AS antes,
         row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_orden) AS orden
  FROM por_dia
)
SELECT cliente_id, tipo_documento, num_documento, nombre_completo, tipo_cliente, fecha_orden AS valid_from,
       lead(fecha_orden) OVER (PARTITION BY cliente_id ORDER BY fecha_orden) AS valid_to
FROM cambios WHERE orden = 1 OR valores IS DISTINCT FROM antes
