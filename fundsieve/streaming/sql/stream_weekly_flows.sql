-- uses: merge_daily_quotes
SELECT cnpj_fundo_classe, date_trunc('week', quote_date)::DATE AS week_start, count(*) AS n_days,
    coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow,
    arg_max(net_assets, quote_date) AS closing_net_assets
FROM merge_daily_quotes GROUP BY ALL
