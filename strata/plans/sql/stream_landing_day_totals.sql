, e AS (SELECT CAST(recibido AS DATE) AS d, 1 AS p, 0 AS l,
               CASE WHEN date_diff('day', fecha_orden, CAST(recibido AS DATE)) >= 15 THEN 1 ELSE 0 END AS late
        FROM typed_purchases
        UNION ALL
        SELECT CAST(timezone('UTC', recibido) AS DATE), 1, 0, 0 FROM compras_online
        WHERE NOT COALESCE(CASE WHEN json_valid(documento) THEN json_type(documento) = 'OBJECT' END, false)
        UNION ALL
        SELECT CAST(recibido AS DATE), 0, 1, 0 FROM typed_lines)
SELECT d AS landing_day, CAST(sum(p) AS BIGINT) AS purchases, CAST(sum(l) AS BIGINT) AS lines,
       CAST(sum(late) AS BIGINT) AS late_purchases
FROM e GROUP BY d
