-- Scores within the last key, and ranks within it too, except that fetch dates are ranked as one.
-- uses: entity_features
WITH scores AS (
    SELECT *,
        (log_aum - avg(log_aum) OVER w) / (stddev(log_aum) OVER w + 1e-6) AS size_score,
        (n_ativos - avg(n_ativos) OVER w) / (stddev(n_ativos) OVER w + 1e-6)
            AS diversification_score,
        (n_emissores - avg(n_emissores) OVER w) / (stddev(n_emissores) OVER w + 1e-6)
            AS issuer_diversification_score,
        (avg(credito_share) OVER w - credito_share) / (stddev(credito_share) OVER w + 1e-6)
            AS credit_risk_score,
        (avg(related_party_share) OVER w - related_party_share)
            / (stddev(related_party_share) OVER w + 1e-6) AS governance_risk_score,
        (avg(issuer_hhi) OVER w - issuer_hhi) / (stddev(issuer_hhi) OVER w + 1e-6)
            AS concentration_risk_score
    FROM entity_features WINDOW w AS (PARTITION BY entity, keys[-1])
),
weighted AS (
    SELECT *,
        0.25 * size_score + 0.20 * diversification_score + 0.20 * issuer_diversification_score
            + 0.15 * credit_risk_score + 0.10 * governance_risk_score
            + 0.10 * concentration_risk_score AS score_conservative,
        0.20 * size_score + 0.15 * diversification_score + 0.15 * issuer_diversification_score
            + 0.20 * credit_risk_score + 0.15 * governance_risk_score
            + 0.15 * concentration_risk_score AS score_balanced,
        0.30 * size_score + 0.20 * diversification_score + 0.20 * issuer_diversification_score
            + 0.10 * credit_risk_score + 0.10 * governance_risk_score
            + 0.10 * concentration_risk_score AS score_institutional
    FROM scores
)
SELECT * EXCLUDE (score_conservative, score_balanced, score_institutional),
    score_conservative,
    if(score_conservative IS NULL, 0,
        dense_rank() OVER (w ORDER BY round(score_conservative, 9) DESC)) AS rank_conservative,
    score_balanced,
    if(score_balanced IS NULL, 0,
        dense_rank() OVER (w ORDER BY round(score_balanced, 9) DESC)) AS rank_balanced,
    score_institutional,
    if(score_institutional IS NULL, 0,
        dense_rank() OVER (w ORDER BY round(score_institutional, 9) DESC)) AS rank_institutional
FROM weighted WINDOW w AS (PARTITION BY entity, if(entity = 'fetch', '', keys[-1]))
