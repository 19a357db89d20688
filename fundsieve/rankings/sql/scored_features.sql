-- One row per fund, period and criterion with the feature behind it, negated for risks.
-- uses: features_monthly
SELECT cnpj_fundo_classe, period,
    unnest(['size_score', 'diversification_score', 'issuer_diversification_score',
        'credit_risk_score', 'governance_risk_score', 'concentration_risk_score']) AS metric,
    unnest([log_aum, n_ativos, n_emissores, -credito_share, -related_party_share, -issuer_hhi]) AS x
FROM features_monthly
