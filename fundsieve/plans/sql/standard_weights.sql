SELECT profile, unnest(weights)::DOUBLE AS weight,
    unnest(['size_score', 'diversification_score', 'issuer_diversification_score',
        'credit_risk_score', 'governance_risk_score', 'concentration_risk_score']) AS metric
FROM (VALUES
    ('conservative', [0.25, 0.20, 0.20, 0.15, 0.10, 0.10]),
    ('balanced', [0.20, 0.15, 0.15, 0.20, 0.15, 0.15]),
    ('institutional', [0.30, 0.20, 0.20, 0.10, 0.10, 0.10])
) AS profiles (profile, weights)
