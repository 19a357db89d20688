-- uses: current_criteria, ranked_profiles
WITH tastes AS (
    SELECT investor_id, metric, avg(score) AS taste
    FROM (
        SELECT DISTINCT investor_id, cnpj_fundo_classe FROM fund_feedback
        WHERE event_kind = 'invested' AND investor_id IS NOT NULL
    )
    JOIN current_criteria USING (cnpj_fundo_classe) GROUP BY ALL
),
offers AS (
    SELECT investor_id, cnpj_fundo_classe, place::INT AS base_place,
        any_value(profile_score) + 0.1 * sum(taste * score) AS adjusted_score
    FROM ranked_profiles JOIN current_criteria USING (cnpj_fundo_classe, period)
    JOIN tastes USING (metric)
    WHERE profile = 'balanced' AND place <= 50 GROUP BY ALL
)
SELECT investor_id,
    row_number() OVER (
        PARTITION BY investor_id ORDER BY round(adjusted_score, 9) DESC, base_place
    )::INT AS place,
    cnpj_fundo_classe, base_place, adjusted_score
FROM offers
ANTI JOIN (FROM fund_feedback WHERE event_kind IN ('invested', 'dismissed'))
    USING (investor_id, cnpj_fundo_classe)
QUALIFY place <= 5
