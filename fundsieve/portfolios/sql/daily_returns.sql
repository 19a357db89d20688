-- uses: merge_daily_quotes
SELECT *,
    quota / lag(quota) OVER (PARTITION BY cnpj_fundo_classe ORDER BY quote_date) - 1 AS change
FROM merge_daily_quotes
