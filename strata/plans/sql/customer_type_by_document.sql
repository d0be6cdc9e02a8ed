SELECT tipo_cliente, tipo_documento, count(cliente_id) AS customers FROM silver_clientes GROUP BY 1, 2
