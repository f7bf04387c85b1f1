-- Uses: silver_customers, silver_orders, silver_products, silver_items
-- Every cell of the silver tables, as text.
SELECT 'clientes' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'pedidos', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'produtos', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'itens', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
