SELECT cnpj_fundo_classe, period, denom_social
FROM fund_holdings WHERE cnpj_fundo_classe IS NOT NULL AND denom_social IS NOT NULL
GROUP BY cnpj_fundo_classe, period, denom_social
QUALIFY row_number() OVER (
    PARTITION BY cnpj_fundo_classe, period ORDER BY count(*) DESC, denom_social
) = 1
