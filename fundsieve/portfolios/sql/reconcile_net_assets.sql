-- uses: parsed_holdings, merge_daily_quotes
WITH reports AS (
    SELECT cnpj_fundo_classe, report_date, max(net_assets) AS filed_net_assets,
        if(filed_net_assets > 0, coalesce(sum(value), 0) / filed_net_assets, NULL) AS position_ratio
    FROM parsed_holdings WHERE cnpj_fundo_classe IS NOT NULL AND report_date IS NOT NULL
    GROUP BY cnpj_fundo_classe, report_date
)
SELECT r.*, quote_date, net_assets AS quoted_net_assets,
    CASE WHEN filed_net_assets IS NULL OR net_assets IS NULL THEN 'unchecked'
        WHEN abs(filed_net_assets - net_assets) <= 0.01 * abs(net_assets) THEN 'agrees'
        ELSE 'differs' END AS status
FROM reports r
LEFT JOIN merge_daily_quotes q ON q.cnpj_fundo_classe = r.cnpj_fundo_classe
    AND net_assets IS NOT NULL AND quote_date BETWEEN report_date - 7 AND report_date
QUALIFY row_number() OVER (PARTITION BY r.cnpj_fundo_classe, report_date
    ORDER BY quote_date DESC) = 1
