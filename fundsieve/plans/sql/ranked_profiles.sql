-- One row per ranked fund, period and profile; `place` orders tied funds by id.
-- uses: rankings_monthly
SELECT *,
    row_number() OVER (PARTITION BY period, profile ORDER BY profile_rank, cnpj_fundo_classe)
        AS place
FROM (
    SELECT cnpj_fundo_classe, period,
        unnest(['conservative', 'balanced', 'institutional']) AS profile,
        unnest([score_conservative, score_balanced, score_institutional]) AS profile_score,
        unnest([rank_conservative, rank_balanced, rank_institutional]) AS profile_rank
    FROM rankings_monthly
)
WHERE profile_rank > 0
