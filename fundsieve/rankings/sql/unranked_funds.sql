-- uses: features_monthly, rankings_monthly, scored_features
WITH reasons AS (
    SELECT cnpj_fundo_classe, period, unnest([
        if(patrimonio_liq IS NULL, 'no_net_assets', NULL),
        if(patrimonio_liq <= -1, 'negative_net_assets', NULL),
        if(credito_share IS NULL OR related_party_share IS NULL, 'zero_total', NULL),
        if(issuer_hhi IS NULL, 'no_issuer', NULL)
    ]) AS reason
    FROM features_monthly
    UNION
    SELECT cnpj_fundo_classe, period, 'no_peers' FROM scored_features
    WHERE x IS NOT NULL QUALIFY count(*) OVER (PARTITION BY period, metric) = 1
)
SELECT cnpj_fundo_classe, period, reason, patrimonio_liq, total_posicao
FROM reasons
JOIN features_monthly USING (cnpj_fundo_classe, period)
JOIN rankings_monthly USING (cnpj_fundo_classe, period)
WHERE rank_balanced = 0 AND reason IS NOT NULL
