, a AS (SELECT DISTINCT cliente_id, periodo FROM silver_compras WHERE cliente_id IS NOT NULL AND periodo IS NOT NULL),
c AS (SELECT cliente_id, min(periodo) AS cohort FROM a GROUP BY cliente_id)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.periodo) AS INTEGER) AS months_since, count(*) AS customers
FROM a JOIN c USING (cliente_id) GROUP BY 1, 2
