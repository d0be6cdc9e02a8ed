, p AS (SELECT 'compras' AS source, venta_id_texto AS source_id,
               list_filter([CASE WHEN cliente_id IS NULL THEN 'cliente_id' END,
                            CASE WHEN factura IS NULL THEN 'factura' END,
                            CASE WHEN fecha_orden IS NULL THEN 'fecha_orden' END,
                            CASE WHEN venta_id IS NULL THEN 'venta_id' END], lambda x: x IS NOT NULL) AS reasons,
               recibido
        FROM typed_purchases),
l AS (SELECT 'detalles' AS source, detalle_id_texto AS source_id,
             list_filter([CASE WHEN detalle_id IS NULL THEN 'detalle_id' END,
                          CASE WHEN factura IS NULL THEN 'factura' END,
                          CASE WHEN precio_unitario IS NULL THEN 'precio_unitario' END,
                          CASE WHEN producto IS NULL THEN 'producto' END,
                          CASE WHEN unidades IS NULL THEN 'unidades' END], lambda x: x IS NOT NULL) AS reasons,
             recibido
      FROM typed_lines),
d AS (SELECT 'compras' AS source, CAST(NULL AS VARCHAR) AS source_id, ['documento'] AS reasons,
             timezone('UTC', recibido) AS recibido
      FROM compras_online WHERE NOT COALESCE(CASE WHEN json_valid(documento) THEN json_type(documento) = 'OBJECT' END, false))
SELECT * FROM p WHERE len(reasons) > 0
UNION ALL SELECT * FROM l WHERE len(reasons) > 0
UNION ALL SELECT * FROM d
