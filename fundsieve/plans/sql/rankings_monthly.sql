-- uses: entity_ranks
SELECT keys[1] AS cnpj_fundo_classe, keys[2] AS period, COLUMNS('score|rank')
FROM entity_ranks WHERE entity = 'month'
