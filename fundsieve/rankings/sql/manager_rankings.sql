-- Only size differs from the pooled features, so only its part of the score is replaced.
-- uses: entity_ranks, features_monthly, latest_sheets
WITH sizes AS (
    SELECT gestor, period, count(*) AS n_funds, sum(patrimonio_liq) AS size,
        CASE WHEN size > -1 THEN ln(1 + size) END AS log_size
    FROM features_monthly JOIN latest_sheets USING (cnpj_fundo_classe, period)
    WHERE gestor IS NOT NULL GROUP BY gestor, period
),
scored AS (
    SELECT gestor, period, n_funds, size AS patrimonio_liq, log_size AS log_aum, total_posicao,
        n_ativos, n_emissores, credito_share, related_party_share, issuer_hhi,
        0.30 * (log_size - avg(log_size) OVER w) / (stddev(log_size) OVER w + 1e-6)
            + 0.20 * (diversification_score + issuer_diversification_score)
            + 0.10 * (credit_risk_score + governance_risk_score + concentration_risk_score)
            AS score_institutional
    FROM sizes JOIN entity_ranks ON entity = 'manager' AND keys = [gestor, period]
    WINDOW w AS (PARTITION BY period)
)
SELECT *,
    if(score_institutional IS NULL, 0,
        dense_rank() OVER (PARTITION BY period ORDER BY round(score_institutional, 9) DESC)
    ) AS rank_institutional
FROM scored
