, pq AS (SELECT count(*) AS total,
           count(*) FILTER (WHERE venta_id_texto IS NOT NULL AND trim(venta_id_texto) <> '' AND venta_id IS NULL) AS venta_id,
           count(*) FILTER (WHERE estado_texto IS NOT NULL AND trim(estado_texto) <> '' AND estado IS NULL) AS estado,
           count(*) FILTER (WHERE fecha_orden_texto IS NOT NULL AND trim(fecha_orden_texto) <> '' AND fecha_orden IS NULL) AS fecha_orden,
           count(*) FILTER (WHERE fecha_entrega_texto IS NOT NULL AND trim(fecha_entrega_texto) <> '' AND fecha_entrega IS NULL) AS fecha_entrega,
           count(*) FILTER (WHERE fecha_envio_texto IS NOT NULL AND trim(fecha_envio_texto) NOT IN ('', 'NaN', '"NaN"') AND fecha_envio IS NULL) AS fecha_envio,
           count(*) FILTER (WHERE cliente_code IS NOT NULL AND trim(cliente_code) <> '' AND cliente_id IS NULL) AS cliente_id
         FROM typed_purchases),
lq AS (SELECT count(*) AS total,
           count(*) FILTER (WHERE detalle_id_texto IS NOT NULL AND trim(detalle_id_texto) <> '' AND detalle_id IS NULL) AS detalle_id,
           count(*) FILTER (WHERE unidades_texto IS NOT NULL AND trim(unidades_texto) <> '' AND unidades IS NULL) AS unidades,
           count(*) FILTER (WHERE precio_texto IS NOT NULL AND trim(precio_texto) <> '' AND precio_unitario IS NULL) AS precio_unitario,
           count(*) FILTER (WHERE oferta_texto IS NOT NULL AND trim(oferta_texto) <> '' AND oferta_id IS NULL) AS oferta_id
       FROM typed_lines),
dq AS (SELECT count(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(documento) THEN json_type(documento) = 'OBJECT' END, false)) AS bad FROM compras_online)
SELECT 'compras' AS table_name, 'venta_id' AS column_name, total AS total_rows, venta_id AS failed_rows FROM pq
UNION ALL SELECT 'compras', 'estado', total, estado FROM pq
UNION ALL SELECT 'compras', 'fecha_orden', total, fecha_orden FROM pq
UNION ALL SELECT 'compras', 'fecha_entrega', total, fecha_entrega FROM pq
UNION ALL SELECT 'compras', 'fecha_envio', total, fecha_envio FROM pq
UNION ALL SELECT 'compras', 'cliente_id', total, cliente_id FROM pq
UNION ALL SELECT 'detalles', 'detalle_id', total, detalle_id FROM lq
UNION ALL SELECT 'detalles', 'unidades', total, unidades FROM lq
UNION ALL SELECT 'detalles', 'precio_unitario', total, precio_unitario FROM lq
UNION ALL SELECT 'detalles', 'oferta_id', total, oferta_id FROM lq
UNION ALL SELECT 'compras', 'documento', pq.total + dq.bad, dq.bad FROM pq, dq
