SELECT cnpj_fundo_classe, dt_comptc, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst,
    period, reference_date
FROM fund_quotes WHERE period = (SELECT max(period) FROM fund_quotes)
