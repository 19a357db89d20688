-- uses: parsed_holdings
SELECT cnpj_fundo_classe, strftime(previous + INTERVAL 1 MONTH, '%Y%m') AS first_missing,
    strftime(report_date - INTERVAL 1 MONTH, '%Y%m') AS last_missing,
    (date_diff('month', previous, report_date) - 1)::INT AS n_missing
FROM (
    SELECT cnpj_fundo_classe, report_date,
        lag(report_date) OVER (PARTITION BY cnpj_fundo_classe ORDER BY report_date) AS previous
    FROM parsed_holdings WHERE cnpj_fundo_classe IS NOT NULL
)
WHERE n_missing > 0
