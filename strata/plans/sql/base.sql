-- Shared steps of the SQL checks, for DuckDB over the landing tables
-- compras_presencial, compras_online and detalles_tienda. Load time is fixed
-- at 2025-08-11 00:00:00 UTC, as in the jobs.
WITH
presencial AS (
  SELECT venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_code,
         tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal,
         CAST(NULL AS VARCHAR) AS dispositivo, CAST(NULL AS VARCHAR) AS direccion,
         'Presencial' AS tipo_compra, timezone('UTC', recibido) AS recibido
  FROM compras_presencial
),
online AS (
  SELECT json_extract_string(documento, '$.VentaID') AS venta_id,
         json_extract_string(documento, '$.Factura') AS factura,
         json_extract_string(documento, '$.FechaOrden') AS fecha_orden,
         json_extract_string(documento, '$.FechaEntrega') AS fecha_entrega,
         json_extract_string(documento, '$.FechaEnvio') AS fecha_envio,
         json_extract_string(documento, '$.Estado') AS estado,
         json_extract_string(documento, '$.ClienteCode') AS cliente_code,
         json_extract_string(documento, '$.TipoCliente') AS tipo_cliente,
         json_extract_string(documento, '$.Nombres') AS nombres,
         json_extract_string(documento, '$.Apellidos') AS apellidos,
         json_extract_string(documento, '$.Vendedor') AS vendedor,
         json_extract_string(documento, '$.Departamento') AS departamento,
         json_extract_string(documento, '$.MetodoPago') AS metodo_pago,
         CAST(NULL AS VARCHAR) AS subtotal,
         json_extract_string(documento, '$.Dispositivo') AS dispositivo,
         json_extract_string(documento, '$.Direccion') AS direccion,
         'Online' AS tipo_compra, timezone('UTC', recibido) AS recibido
  FROM (SELECT CASE WHEN json_valid(documento) THEN documento END AS documento, recibido FROM compras_online)
  WHERE documento IS NOT NULL AND json_type(documento) = 'OBJECT'
),
bronze_compras AS (
  SELECT venta_id, factura, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_code,
         tipo_cliente, nombres, apellidos, vendedor, departamento, metodo_pago, subtotal,
         dispositivo, direccion, tipo_compra, TIMESTAMP '2025-08-11 00:00:00' AS fecha_carga, recibido
  FROM (SELECT * FROM presencial UNION ALL SELECT * FROM online)
),
bronze_detalles AS (
  SELECT detalle_id, factura, categoria, subcategoria, producto, unidades, precio_unitario,
         oferta_id, archivo AS nombre_archivo, TIMESTAMP '2025-08-11 00:00:00' AS fecha_carga,
         timezone('UTC', recibido) AS recibido
  FROM detalles_tienda
),
tp0 AS (
  SELECT
    CASE WHEN regexp_full_match(trim(venta_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(venta_id) AS INTEGER) END AS venta_id,
    upper(trim(factura)) AS factura,
    tipo_compra,
    CASE WHEN regexp_full_match(trim(fecha_orden), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(fecha_orden), '%Y-%m-%d') AS DATE) END AS fecha_orden,
    CASE WHEN regexp_full_match(trim(fecha_entrega), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(fecha_entrega), '%d/%m/%Y') AS DATE) END AS fecha_entrega,
    CASE WHEN regexp_full_match(trim(fecha_envio), '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime('20' || substr(trim(fecha_envio), 7, 2) || '-' || substr(trim(fecha_envio), 4, 2)
                                || '-' || substr(trim(fecha_envio), 1, 2), '%Y-%m-%d') AS DATE) END AS fecha_envio,
    CASE WHEN regexp_full_match(trim(estado), '[+-]?[0-9]+') THEN TRY_CAST(trim(estado) AS INTEGER) END AS estado,
    CASE WHEN strpos(cliente_code, '-') > 0 THEN substr(cliente_code, 1, strpos(cliente_code, '-') - 1)
         ELSE cliente_code END AS cliente_text,
    trim(CASE WHEN strpos(cliente_code, '-') > 0
              THEN substr(cliente_code, length(cliente_code) - strpos(reverse(cliente_code), '-') + 2)
              ELSE cliente_code END) AS documento_text,
    COALESCE(NULLIF(trim(vendedor), ''), 'No Identificado') AS vendedor,
    trim(departamento) AS departamento,
    trim(metodo_pago) AS metodo_pago,
    trim(array_to_string(list_transform(string_split(lower(nombres), ' '),
                                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')) AS nombres_p,
    trim(array_to_string(list_transform(string_split(lower(apellidos), ' '),
                                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')) AS apellidos_p,
    upper(trim(tipo_cliente)) AS tipo_cliente,
    subtotal AS subtotal_texto,
    venta_id AS venta_id_texto, estado AS estado_texto, fecha_orden AS fecha_orden_texto,
    fecha_entrega AS fecha_entrega_texto, fecha_envio AS fecha_envio_texto, cliente_code,
    recibido
  FROM bronze_compras
),
tp AS (
  SELECT venta_id, factura, tipo_compra, fecha_orden, fecha_entrega, fecha_envio, estado,
         CASE WHEN regexp_full_match(trim(cliente_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(cliente_text) AS INTEGER) END AS cliente_id,
         vendedor, departamento, metodo_pago,
         CASE WHEN estado = 5 THEN CAST(date_diff('day', fecha_orden, fecha_envio) AS INTEGER) END AS dias_envio,
         CAST(date_trunc('month', fecha_orden) AS DATE) AS periodo,
         CASE WHEN length(documento_text) >= 8 THEN documento_text ELSE lpad(documento_text, 8, '0') END AS num_documento,
         nombres_p || ' ' || apellidos_p AS nombre_completo,
         tipo_cliente, subtotal_texto, documento_text, venta_id_texto, estado_texto, fecha_orden_texto,
         fecha_entrega_texto, fecha_envio_texto, cliente_code, recibido
  FROM tp0
),
typed_purchases AS (
  SELECT *,
         CASE WHEN dias_envio IS NULL THEN NULL WHEN dias_envio <= 3 THEN '[0 - 3 días]'
              WHEN dias_envio <= 7 THEN '[4 - 7 días]' ELSE '[más de 8 días]' END AS grupo_dias_envio,
         CASE WHEN length(num_documento) = 8 THEN 'DNI'
              WHEN length(num_documento) = 11 AND substr(num_documento, 1, 2) = '10' THEN 'RUC10'
              WHEN length(num_documento) = 11 AND substr(num_documento, 1, 2) = '20' THEN 'RUC20' END AS tipo_documento
  FROM tp
),
silver_compras AS (
  SELECT venta_id, factura, tipo_compra, fecha_orden, fecha_entrega, fecha_envio, estado, cliente_id,
         vendedor, departamento, metodo_pago, dias_envio, grupo_dias_envio, periodo,
         TIMESTAMP '2025-08-11 00:00:00' AS fecha_actualizacion
  FROM typed_purchases
),
silver_clientes AS (
  SELECT cliente_id, tipo_documento, num_documento, nombre_completo, tipo_cliente,
         TIMESTAMP '2025-08-11 00:00:00' AS fecha_actualizacion
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id
                                 ORDER BY fecha_orden DESC NULLS LAST, venta_id DESC NULLS LAST,
                                          nombre_completo ASC NULLS LAST, tipo_cliente ASC NULLS LAST,
                                          num_documento ASC NULLS LAST) AS rn
    FROM typed_purchases WHERE cliente_id IS NOT NULL)
  WHERE rn = 1
),
typed_lines AS (
  SELECT
    CASE WHEN regexp_full_match(trim(detalle_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(detalle_id) AS INTEGER) END AS detalle_id,
    upper(trim(factura)) AS factura,
    CASE WHEN regexp_full_match(trim(oferta_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(oferta_id) AS INTEGER) END AS oferta_id,
    trim(producto) AS producto,
    upper(trim(categoria)) AS categoria,
    upper(trim(subcategoria)) AS subcategoria,
    CASE WHEN regexp_full_match(trim(unidades), '[+-]?[0-9]+') THEN TRY_CAST(trim(unidades) AS INTEGER) END AS unidades,
    CASE WHEN regexp_full_match(trim(precio_unitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(precio_unitario) AS DOUBLE) END AS precio_unitario,
    split_part(nombre_archivo, '.', 1) AS tienda,
    CAST(CASE WHEN regexp_full_match(trim(unidades), '[+-]?[0-9]+') THEN TRY_CAST(trim(unidades) AS INTEGER) END AS DOUBLE)
      * CASE WHEN regexp_full_match(trim(precio_unitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(precio_unitario) AS DOUBLE) END AS subtotal,
    detalle_id AS detalle_id_texto, unidades AS unidades_texto, precio_unitario AS precio_texto,
    oferta_id AS oferta_texto,
    recibido
  FROM bronze_detalles
),
silver_productos AS (
  SELECT CAST(row_number() OVER (ORDER BY producto) AS BIGINT) AS producto_id, producto, categoria, subcategoria,
         TIMESTAMP '2025-08-11 00:00:00' AS fecha_actualizacion
  FROM (
    SELECT producto, categoria, subcategoria,
           row_number() OVER (PARTITION BY producto ORDER BY detalle_id ASC NULLS LAST,
                              categoria ASC NULLS LAST, subcategoria ASC NULLS LAST) AS rn
    FROM typed_lines WHERE producto IS NOT NULL)
  WHERE rn = 1
),
silver_detalles AS (
  SELECT l.detalle_id, l.factura, l.oferta_id, p.producto_id, l.producto, l.unidades, l.precio_unitario,
         CAST(l.unidades AS DOUBLE) * l.precio_unitario AS subtotal,
         TIMESTAMP '2025-08-11 00:00:00' AS fecha_actualizacion
  FROM typed_lines l JOIN silver_productos p ON l.producto = p.producto
  WHERE l.detalle_id IS NOT NULL
),
fact AS (
  SELECT c.periodo, c.venta_id, c.factura, c.tipo_compra, c.fecha_orden, c.fecha_entrega, c.fecha_envio,
         c.estado, c.cliente_id, c.vendedor, c.departamento, c.metodo_pago, c.grupo_dias_envio,
         d.detalle_id, d.producto_id, d.unidades, d.subtotal,
         TIMESTAMP '2025-08-11 00:00:00' AS fecha_actualizacion
  FROM silver_compras c JOIN silver_detalles d ON c.factura = d.factura
)
