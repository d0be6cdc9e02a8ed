, counts AS (
  SELECT 'bronze_compras' AS table_name, count(*) AS n FROM bronze_compras UNION ALL
  SELECT 'bronze_detalles', count(*) FROM bronze_detalles UNION ALL SELECT 'silver_compras', count(*) FROM silver_compras UNION ALL
  SELECT 'silver_clientes', count(*) FROM silver_clientes UNION ALL SELECT 'silver_productos', count(*) FROM silver_productos UNION ALL
  SELECT 'silver_detalles', count(*) FROM silver_detalles UNION ALL SELECT 'gold_fact_compras', count(*) FROM fact)
SELECT table_name, n AS rows_written,
       CASE table_name WHEN 'silver_clientes' THEN (SELECT count(*) FROM silver_compras WHERE cliente_id IS NULL)
         WHEN 'silver_productos' THEN (SELECT count(*) FROM typed_lines WHERE producto IS NULL)
         WHEN 'silver_detalles' THEN (SELECT count(*) FROM typed_lines WHERE producto IS NULL OR detalle_id IS NULL)
         ELSE 0 END AS dropped_null_key,
       CASE table_name WHEN 'bronze_compras' THEN (SELECT count(*) FROM compras_online) - (SELECT count(*) FROM online)
         ELSE 0 END AS invalid_documents
FROM counts
