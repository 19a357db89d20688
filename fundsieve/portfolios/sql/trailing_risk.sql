-- uses: daily_returns
SELECT *, max(drawdown) OVER (PARTITION BY cnpj_fundo_classe ORDER BY quote_date) AS max_drawdown
FROM (
    SELECT cnpj_fundo_classe, quote_date, quota / lag(quota, 21) OVER w - 1 AS return_21,
        if(count(change) OVER recent = 63, stddev(change) OVER recent * sqrt(252), NULL)
            AS volatility_63,
        1 - quota / max(quota) OVER w AS drawdown
    FROM daily_returns
    WINDOW w AS (PARTITION BY cnpj_fundo_classe ORDER BY quote_date),
        recent AS (PARTITION BY cnpj_fundo_classe ORDER BY quote_date ROWS 62 PRECEDING)
)
