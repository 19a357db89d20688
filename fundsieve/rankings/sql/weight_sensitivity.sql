-- uses: ranked_criteria, rankings_monthly
WITH variants AS (
    SELECT cnpj_fundo_classe, period, metric, score, score_conservative,
        unnest([-0.05, 0, 0.05]) AS change
    FROM ranked_criteria JOIN rankings_monthly USING (cnpj_fundo_classe, period)
),
ranks AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY period, metric, change
        ORDER BY round(score_conservative + change * score, 9) DESC
    ) AS rank
    FROM variants WHERE change <> 0 OR metric = 'size_score'
)
SELECT cnpj_fundo_classe, period, max(rank) FILTER (change = 0) AS base_rank,
    min(rank) AS best_rank, max(rank) AS worst_rank, count(*) FILTER (rank <= 5) AS n_top_five
FROM ranks GROUP BY ALL
