-- uses: scored_features, latest_sheets
WITH classified AS (
    SELECT f.*, lower(trim(classe, ' ')) AS classe
    FROM scored_features f LEFT JOIN latest_sheets USING (cnpj_fundo_classe, period)
),
scores AS (
    SELECT cnpj_fundo_classe, period, classe, nullif(count(classe) OVER w, 0) AS n_peers, metric,
        if(classe IS NULL, NULL, (x - avg(x) OVER w) / (stddev(x) OVER w + 1e-6)) AS z
    FROM classified WINDOW w AS (PARTITION BY period, classe, metric)
)
FROM scores PIVOT (max(z) FOR metric IN (
    'size_score', 'diversification_score', 'issuer_diversification_score',
    'credit_risk_score', 'governance_risk_score', 'concentration_risk_score'
))
