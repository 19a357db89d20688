-- uses: daily_returns
SELECT cnpj_fundo_classe, strftime(quote_date, '%Y%m') AS quote_month, count(*) AS n_returns,
    product(1 + change) - 1 AS month_return, stddev(change) * sqrt(252) AS volatility,
    if(n_returns >= 10 AND volatility >= 1e-9, 252 * (avg(change) - 0.0003) / volatility, NULL)
        AS sharpe
FROM daily_returns WHERE change IS NOT NULL GROUP BY cnpj_fundo_classe, quote_month
