, f AS (SELECT DISTINCT cliente_id, factura, fecha_orden FROM fact
              WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL),
r AS (SELECT a.cliente_id, a.fecha_orden AS return_date, max(b.fecha_orden) AS last_order, count(DISTINCT b.factura) AS n
      FROM (SELECT DISTINCT cliente_id, fecha_orden FROM f) a
      JOIN f b ON a.cliente_id = b.cliente_id AND b.fecha_orden < a.fecha_orden GROUP BY ALL)
SELECT CAST(date_trunc('month', return_date) AS DATE) AS periodo, cliente_id, return_date, last_order,
       CAST(return_date - last_order AS INTEGER) AS gap_days
FROM r WHERE n >= 2 AND return_date - last_order > 90
