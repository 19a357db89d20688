-- uses: days
SELECT dataset, period, row_number() OVER (PARTITION BY dataset ORDER BY period)::INT AS period_no,
    count(*) AS n_rows, count(DISTINCT cnpj_fundo_classe) AS n_funds,
    max(reference_date) AS last_fetched,
    count(*) FILTER (strftime(day, '%Y%m') < period) AS n_late
FROM (
    SELECT 'cda' AS dataset, * FROM fund_holdings
    UNION ALL BY NAME
    SELECT 'cotas' AS dataset, * FROM fund_quotes
)
LEFT JOIN days ON text = dt_comptc
GROUP BY dataset, period
