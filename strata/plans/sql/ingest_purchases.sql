SELECT * FROM bronze_compras
