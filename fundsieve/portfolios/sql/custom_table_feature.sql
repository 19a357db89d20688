-- uses: features_monthly, issuer_weights
SELECT cnpj_fundo_classe, period, n_emissores,
    list_sum(max(position_value, 5)) / sum(position_value) AS top_issuer_share
FROM features_monthly
LEFT JOIN (FROM issuer_weights WHERE position_value > 0) USING (cnpj_fundo_classe, period)
GROUP BY ALL
