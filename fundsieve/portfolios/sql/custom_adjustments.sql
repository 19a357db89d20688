-- uses: features_monthly
SELECT cnpj_fundo_classe, period, x AS patrimonio_liq, sign(x) * ln(1 + abs(x)) AS signed_log,
    CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END AS winsorised,
    coalesce(sign(winsorised) * ln(1 + abs(winsorised)), 0) AS winsorised_log
FROM (
    SELECT cnpj_fundo_classe, period, patrimonio_liq AS x,
        quantile_cont(x, 0.01) OVER () AS low, quantile_cont(x, 0.99) OVER () AS high
    FROM features_monthly
)
