-- uses: entity_ranks
SELECT keys[1] AS cnpj_fundo_classe, keys[2] AS report_month, COLUMNS('^(?:score|rank)_')
FROM entity_ranks WHERE entity = 'report'
