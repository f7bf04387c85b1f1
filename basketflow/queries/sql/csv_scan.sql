-- Uses: csv_records
SELECT cells[1] AS id_produto, cells[2] AS nome_produto, cells[3] AS categoria, cells[4] AS preco
FROM csv_records
WHERE file_name = 'Produtos.csv'
