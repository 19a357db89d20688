-- A weight on an earlier profile is unfolded into weights on that profile's own metrics.
-- uses: declared_weights, features_monthly, rankings_monthly
WITH RECURSIVE unfolded AS (
    SELECT profile, spec_no, metric, weight FROM declared_weights
    UNION ALL
    SELECT u.profile, d.spec_no, d.metric, u.weight * d.weight
    FROM unfolded u
    JOIN declared_weights d ON u.metric = 'score_' || d.profile AND d.spec_no < u.spec_no
),
metrics AS (
    FROM (
        SELECT f.*, COLUMNS('_score$')
        FROM features_monthly f JOIN rankings_monthly USING (cnpj_fundo_classe, period)
    ) UNPIVOT INCLUDE NULLS (x FOR metric IN (COLUMNS(* EXCLUDE (cnpj_fundo_classe, period))))
),
terms AS (
    SELECT cnpj_fundo_classe, period, profile, weight * x AS term
    FROM metrics JOIN unfolded USING (metric)
    UNION ALL
    SELECT cnpj_fundo_classe, period, unnest((SELECT list(profile) FROM profile_specs)), 0
    FROM features_monthly
),
scores AS (
    SELECT cnpj_fundo_classe, period, profile,
        if(count(term) = count(*), sum(term), NULL) AS profile_score
    FROM terms GROUP BY ALL
)
SELECT *,
    if(profile_score IS NULL, 0,
        dense_rank() OVER (PARTITION BY profile ORDER BY round(profile_score, 9) DESC)
    ) AS profile_rank
FROM scores
