-- uses: parsed_holdings
SELECT cnpj_fundo_classe, period, count(*) AS n_lines,
    count(*) FILTER (is_credit) AS n_credit_exact,
    count(*) FILTER (
        lower(trim(strip_accents(tp_aplic), ' '))
            IN ('debentures', 'cedula de credito', 'cri', 'cra', 'notas promissorias')
    ) AS n_credit_loose
FROM parsed_holdings WHERE cnpj_fundo_classe IS NOT NULL GROUP BY ALL
