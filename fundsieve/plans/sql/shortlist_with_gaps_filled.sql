-- uses: score_features, standard_weights
WITH ranks AS (
    SELECT cnpj_fundo_classe, denom_social, reference_date, profile,
        dense_rank() OVER (
            PARTITION BY profile ORDER BY round(sum(weight * coalesce(score, 0)), 9) DESC
        ) AS rank
    FROM score_features UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS('_score$')))
    JOIN standard_weights USING (metric)
    GROUP BY cnpj_fundo_classe, denom_social, reference_date, profile
),
funds AS (
    SELECT cnpj_fundo_classe, denom_social, reference_date,
        max(rank) FILTER (profile = 'conservative') AS rank_conservative,
        max(rank) FILTER (profile = 'balanced') AS rank_balanced,
        max(rank) FILTER (profile = 'institutional') AS rank_institutional
    FROM ranks GROUP BY ALL
)
SELECT cnpj_fundo_classe, denom_social, reference_date,
    row_number() OVER (
        ORDER BY rank_conservative, cnpj_fundo_classe, denom_social, reference_date
    )::INT AS place,
    rank_conservative, rank_balanced, rank_institutional
FROM funds QUALIFY place <= 5
