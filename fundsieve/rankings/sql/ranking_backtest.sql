-- uses: ranked_profiles, monthly_sharpe
SELECT period, profile, quintile, count(*) AS n_funds, count(n_returns) AS n_quoted,
    avg(month_return) AS mean_return, avg(volatility) AS mean_volatility
FROM (
    SELECT *,
        (5 * (place - 1) // count(*) OVER (PARTITION BY period, profile) + 1)::INT AS quintile,
        CASE WHEN regexp_full_match(period, '[0-9]{6}')
            THEN strftime(try_strptime(period, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')
        END AS quote_month
    FROM ranked_profiles
)
LEFT JOIN monthly_sharpe USING (cnpj_fundo_classe, quote_month)
GROUP BY ALL
