, r AS (SELECT periodo, tipo_compra, date_diff('day', fecha_orden, CAST(recibido AS DATE)) AS delay,
               CAST(recibido AS DATE) >= CAST(periodo + INTERVAL 3 MONTH AS DATE) AS outside
        FROM typed_purchases WHERE fecha_orden IS NOT NULL)
SELECT periodo, tipo_compra, count(*) AS purchases, count(*) FILTER (WHERE delay > 14) AS late_purchases,
       CAST(max(delay) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE outside) AS outside_window
FROM r GROUP BY periodo, tipo_compra
