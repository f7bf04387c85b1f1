-- Every product name and category with its accents repaired.
SELECT raw_text,
       raw_text.replace('Ã§Ã£', 'çã').replace('Ã´', 'ô').replace('Ã¡', 'á').replace('Ã©', 'é').replace('Ã', 'á')
           AS repaired_text
FROM (SELECT nome_produto AS raw_text FROM produtos UNION SELECT categoria FROM produtos)
