, pv AS (SELECT trim(venta_id) AS id, venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_code,
                tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal, dispositivo,
                direccion, tipo_compra, recibido, count(*) AS n
         FROM bronze_compras WHERE venta_id IS NOT NULL GROUP BY ALL),
lv AS (SELECT trim(detalle_id) AS id, detalle_id, factura, categoria, subcategoria, producto, unidades,
              precio_unitario, oferta_id, nombre_archivo, recibido, count(*) AS n
       FROM bronze_detalles WHERE detalle_id IS NOT NULL GROUP BY ALL)
SELECT 'compras' AS source, id, sum(n) AS copies, count(*) AS versions FROM pv GROUP BY id HAVING sum(n) > 1
UNION ALL
SELECT 'detalles', id, sum(n), count(*) FROM lv GROUP BY id HAVING sum(n) > 1
