-- uses: ranked_criteria, rankings_monthly
WITH dominated AS (
    SELECT period, own.cnpj_fundo_classe
    FROM ranked_criteria own JOIN ranked_criteria rival USING (period, metric)
    GROUP BY period, own.cnpj_fundo_classe, rival.cnpj_fundo_classe
    HAVING bool_and(round(rival.score, 9) >= round(own.score, 9))
        AND bool_or(round(rival.score, 9) > round(own.score, 9))
)
SELECT cnpj_fundo_classe, period, COLUMNS('_score$')
FROM rankings_monthly ANTI JOIN dominated USING (cnpj_fundo_classe, period)
WHERE rank_balanced > 0
