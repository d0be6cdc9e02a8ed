, a AS (SELECT DISTINCT cliente_id, periodo FROM silver_compras WHERE cliente_id IS NOT NULL AND periodo IS NOT NULL),
c AS (SELECT cliente_id, min(periodo) AS first FROM a GROUP BY cliente_id)
SELECT a.periodo, count(*) AS customers, count(*) FILTER (WHERE a.periodo > c.first) AS returning,
       count(*) FILTER (WHERE a.periodo > c.first) / count(*) AS rate
FROM a JOIN c USING (cliente_id) GROUP BY a.periodo
