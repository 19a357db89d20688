-- uses: entity_features
SELECT keys[1] AS cnpj_fundo_classe, keys[2] AS period, * EXCLUDE (entity, keys)
FROM entity_features WHERE entity = 'month'
