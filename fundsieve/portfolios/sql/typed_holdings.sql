-- uses: parsed_holdings, numbers
SELECT cnpj_fundo_classe, period, cd_ativo, net_assets, number AS position_value,
    is_credit::BIGINT AS is_credito, is_related::BIGINT AS is_related
FROM parsed_holdings LEFT JOIN numbers ON text = vl_merc_pos_final
WHERE cnpj_fundo_classe IS NOT NULL AND denom_social IS NOT NULL
