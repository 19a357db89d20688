-- uses: parsed_holdings
SELECT period, count(*) AS n_rows,
    count(*) FILTER (cnpj_fundo_classe || denom_social IS NULL) AS n_null_key,
    count(*) - count(vl_merc_pos_final) AS n_null_value,
    count(vl_merc_pos_final) - count(value) AS n_bad_value,
    count(vl_patrim_liq) - count(net_assets) AS n_bad_net_assets,
    count(*) - count(cpf_cnpj_emissor) AS n_no_issuer,
    count(*) - count(DISTINCT whole_row) AS n_repeats,
    coalesce(sum(value) FILTER (cnpj_fundo_classe || denom_social IS NULL), 0)::DOUBLE
        AS dropped_value
FROM parsed_holdings AS whole_row GROUP BY period
