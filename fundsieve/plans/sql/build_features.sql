-- uses: entity_features
SELECT keys[1] AS cnpj_fundo_classe, keys[2] AS denom_social, keys[3] AS reference_date,
    * EXCLUDE (entity, keys)
FROM entity_features WHERE entity = 'fetch'
