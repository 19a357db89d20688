-- uses: entity_features
SELECT keys[1] AS cpf_cnpj_emissor, keys[2] AS period, total_posicao, n_emissores AS n_funds,
    n_ativos, credito_share, related_party_share, issuer_hhi AS holder_hhi
FROM entity_features WHERE entity = 'issuer'
