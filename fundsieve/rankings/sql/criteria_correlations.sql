-- uses: ranked_criteria
SELECT period, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_funds,
    nullif(corr(a.score, b.score), 'NaN') AS correlation
FROM ranked_criteria a JOIN ranked_criteria b USING (cnpj_fundo_classe, period)
WHERE a.metric < b.metric GROUP BY ALL
