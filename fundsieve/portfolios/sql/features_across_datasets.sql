-- uses: features_monthly, numbers
WITH quoted AS (
    SELECT cnpj_fundo_classe, period, max(n.number) AS peak_net_assets,
        coalesce(sum(i.number), 0) AS inflow, coalesce(sum(o.number), 0) AS outflow,
        count(DISTINCT dt_comptc) AS n_days
    FROM fund_quotes
    LEFT JOIN numbers n ON n.text = vl_patrim_liq
    LEFT JOIN numbers i ON i.text = captc_dia
    LEFT JOIN numbers o ON o.text = resg_dia
    WHERE cnpj_fundo_classe IS NOT NULL GROUP BY ALL
)
SELECT cnpj_fundo_classe, period, total_posicao, n_ativos, peak_net_assets, inflow, outflow, n_days
FROM features_monthly FULL JOIN quoted USING (cnpj_fundo_classe, period)
