, filas AS (
  SELECT c.periodo, c.factura, d.subtotal, CAST(date_trunc('month', greatest(c.recibido, d.recibido)) AS DATE) AS known_month
  FROM typed_purchases c JOIN typed_lines d ON c.factura = d.factura
  WHERE d.detalle_id IS NOT NULL AND d.producto IS NOT NULL
), meses AS (SELECT DISTINCT periodo, known_month FROM filas)
SELECT m.periodo, m.known_month, count(DISTINCT f.factura) AS invoices, round(sum(f.subtotal), 2) AS sales
FROM meses m JOIN filas f ON f.periodo IS NOT DISTINCT FROM m.periodo AND f.known_month <= m.known_month
GROUP BY ALL
