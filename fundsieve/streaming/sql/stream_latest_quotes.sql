-- uses: daily_returns
SELECT cnpj_fundo_classe, quote_date, quota, net_assets, lag(quote_date) OVER w AS previous_date,
    change AS last_return
FROM daily_returns WINDOW w AS (PARTITION BY cnpj_fundo_classe ORDER BY quote_date)
QUALIFY lead(quote_date) OVER w IS NULL
