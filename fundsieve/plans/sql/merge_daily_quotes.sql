-- uses: numbers, days
SELECT cnpj_fundo_classe, day AS quote_date, q.number AS quota, n.number AS net_assets,
    i.number AS inflow, o.number AS outflow, period
FROM fund_quotes
JOIN days d ON d.text = dt_comptc
JOIN numbers q ON q.text = vl_quota
LEFT JOIN numbers n ON n.text = vl_patrim_liq
LEFT JOIN numbers i ON i.text = captc_dia
LEFT JOIN numbers o ON o.text = resg_dia
WHERE cnpj_fundo_classe IS NOT NULL AND day IS NOT NULL AND quota > 0
QUALIFY row_number() OVER (
    PARTITION BY cnpj_fundo_classe, day
    ORDER BY period DESC, quota DESC, net_assets DESC, inflow DESC, outflow DESC
) = 1
