-- uses: parsed_holdings
SELECT cnpj_fundo_classe, period, cpf_cnpj_emissor, held::DOUBLE AS position_value,
    nullif(held::DOUBLE / sum(held) OVER (PARTITION BY cnpj_fundo_classe, period)::DOUBLE, 'NaN')
        AS weight
FROM (
    SELECT cnpj_fundo_classe, period, cpf_cnpj_emissor, coalesce(sum(value), 0) AS held
    FROM parsed_holdings
    WHERE cnpj_fundo_classe IS NOT NULL AND cpf_cnpj_emissor IS NOT NULL GROUP BY ALL
)
