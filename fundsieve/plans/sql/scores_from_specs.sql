-- Measures come before every spec; each step scores what the step before has produced.
WITH RECURSIVE known AS (
    SELECT sheet_id, period, NULL::INT AS spec_no,
        unnest(['taxa_adm', 'taxa_saida', 'prazo_resgate', 'duracao', 'carrego']) AS name,
        unnest([if(isnan(x), NULL, x)
            FOR x IN [taxa_adm, taxa_saida, prazo_resgate, duracao, carrego]]) AS x
    FROM fund_factsheets
    UNION ALL
    SELECT sheet_id, period, s.spec_no, score_name,
        coalesce(
            if(list_contains(adjustments, 'invert'), -1, 1)
                * (x - avg(x) OVER w) / (stddev(x) OVER w + 1e-6),
            if(list_contains(adjustments, 'coalesce'), 0, NULL)
        )
    FROM known k
    JOIN score_specs s ON s.feature = k.name AND coalesce(k.spec_no < s.spec_no, true)
    WINDOW w AS (PARTITION BY score_name, period, if(period IS NULL, sheet_id, NULL))
)
SELECT sheet_id, name AS score_name, x AS score_value
FROM (
    SELECT sheet_id, unnest((SELECT list(score_name) FROM score_specs)) AS name
    FROM fund_factsheets
)
LEFT JOIN (FROM known WHERE spec_no IS NOT NULL) USING (sheet_id, name)
