-- uses: parsed_holdings, numbers
WITH RECURSIVE cells AS (
    SELECT 'cda' AS dataset, fund, month, source_column, text
    FROM (SELECT *, cnpj_fundo_classe AS fund, period AS month FROM fund_holdings)
    UNPIVOT INCLUDE NULLS (text FOR source_column IN (COLUMNS(* EXCLUDE (fund, month))))
    UNION ALL
    SELECT 'cotas', fund, month, source_column, text
    FROM (SELECT *, cnpj_fundo_classe AS fund, period AS month FROM fund_quotes)
    UNPIVOT INCLUDE NULLS (text FOR source_column IN (COLUMNS(* EXCLUDE (fund, month))))
),
issuers AS (
    SELECT cnpj_fundo_classe, period, cpf_cnpj_emissor, coalesce(sum(value), 0) AS held
    FROM parsed_holdings WHERE cpf_cnpj_emissor IS NOT NULL GROUP BY ALL
),
unadjusted AS (
    SELECT fund, month, dataset, feature,
        CASE method_name WHEN 'max' THEN max(number) WHEN 'sum' THEN coalesce(sum(number), 0)
            WHEN 'nunique' THEN count(DISTINCT text)
            ELSE count(*) FILTER (list_contains(match_values, text)) END AS x
    FROM cells JOIN feature_specs USING (dataset, source_column) LEFT JOIN numbers USING (text)
    WHERE method_name IN ('max', 'sum', 'nunique', 'isin')
    GROUP BY fund, month, dataset, feature, method_name
    UNION ALL
    SELECT cnpj_fundo_classe, period, dataset, feature,
        nullif(coalesce(sum(value) FILTER (
            if(method_name = 'class_share', list_contains(match_values, tp_aplic), is_related)
        ), 0)::DOUBLE / coalesce(sum(value), 0)::DOUBLE, 'NaN')
    FROM parsed_holdings JOIN feature_specs ON method_name IN ('class_share', 'related_share')
    GROUP BY ALL
    UNION ALL
    SELECT cnpj_fundo_classe, period, dataset, feature,
        if(bool_and(held = 0), 0, sum(held::DOUBLE ** 2) / sum(held)::DOUBLE ** 2)
    FROM issuers JOIN feature_specs ON method_name = 'hhi' GROUP BY ALL
),
adjusted AS (
    SELECT fund, month, dataset, feature, x, coalesce(adjustments, []) AS pending
    FROM unadjusted JOIN feature_specs USING (dataset, feature)
    UNION ALL
    SELECT fund, month, dataset, feature,
        CASE pending[1] WHEN 'clip' THEN CASE WHEN x < 0 THEN 0 WHEN x > 1 THEN 1 ELSE x END
            WHEN 'log' THEN CASE WHEN x > -1 THEN ln(1 + x) END ELSE coalesce(x, 0) END,
        pending[2:]
    FROM adjusted WHERE len(pending) > 0
),
wanted AS (
    SELECT fund, month,
        unnest((SELECT list({dataset: dataset, feature: feature}) FROM feature_specs),
            recursive := true)
    FROM (SELECT DISTINCT fund, month FROM cells SEMI JOIN feature_specs USING (dataset))
    WHERE fund IS NOT NULL
)
SELECT fund AS cnpj_fundo_classe, month AS period, dataset, feature, x AS feature_value
FROM wanted LEFT JOIN (FROM adjusted WHERE len(pending) = 0) USING (fund, month, dataset, feature)
