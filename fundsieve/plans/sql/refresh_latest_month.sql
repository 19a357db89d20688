-- uses: rankings_monthly
SELECT cnpj_fundo_classe, period, score_balanced,
    CASE WHEN is_new THEN NULL WHEN score_balanced IS NULL THEN 0
        ELSE dense_rank() OVER (PARTITION BY is_new ORDER BY round(score_balanced, 9) DESC)
    END AS rank_before,
    if(score_balanced IS NULL, 0, dense_rank() OVER (ORDER BY round(score_balanced, 9) DESC))
        AS rank_after
FROM (SELECT *, period = (SELECT max(period) FROM fund_holdings) AS is_new FROM rankings_monthly)
