-- uses: standard_weights
WITH latest AS (
    SELECT investor_id, metric, arg_max(likert, (answered_at, answer_id)) AS given
    FROM investor_answers SEMI JOIN standard_weights USING (metric)
    WHERE likert BETWEEN 1 AND 5 GROUP BY ALL
),
asked AS (
    SELECT investor_id, unnest((SELECT list(DISTINCT metric) FROM standard_weights)) AS metric
    FROM (SELECT DISTINCT investor_id FROM latest)
)
SELECT investor_id, metric, coalesce(given, 3) AS likert, given IS NOT NULL AS answered,
    likert / sum(likert) OVER (PARTITION BY investor_id) AS weight
FROM asked LEFT JOIN latest USING (investor_id, metric)
