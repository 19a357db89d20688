-- uses: declared_weights, rankings_monthly
SELECT cnpj_fundo_classe, period, profile, sum(weight) AS weight_sum,
    if(count(score) = count(*), sum(weight * score) / sum(weight), NULL) AS utility
FROM rankings_monthly UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS('_score$')))
JOIN declared_weights USING (metric)
GROUP BY ALL HAVING abs(sum(weight)) > 1e-12
