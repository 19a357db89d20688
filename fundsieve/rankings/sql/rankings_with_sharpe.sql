-- uses: rankings_monthly, monthly_sharpe
SELECT * EXCLUDE (rank_balanced),
    if(blended_score IS NULL, 0,
        dense_rank() OVER (PARTITION BY period ORDER BY round(blended_score, 9) DESC)
    ) AS blended_rank,
    rank_balanced
FROM (
    SELECT r.cnpj_fundo_classe, period, sharpe,
        coalesce((sharpe - avg(sharpe) OVER w) / (stddev(sharpe) OVER w + 1e-6), 0) AS sharpe_score,
        0.8 * score_balanced + 0.2 * sharpe_score AS blended_score, rank_balanced
    FROM rankings_monthly r
    LEFT JOIN monthly_sharpe s ON s.cnpj_fundo_classe = r.cnpj_fundo_classe AND quote_month = period
    WINDOW w AS (PARTITION BY period)
)
