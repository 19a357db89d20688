-- uses: features_monthly
WITH RECURSIVE kept AS (
    SELECT period, n_ativos AS x, 0 AS n_rounds FROM features_monthly
    UNION ALL
    SELECT period, x, n_rounds + 1
    FROM (
        SELECT *, abs(x - avg(x) OVER w) > 3 * stddev(x) OVER w AS is_far
        FROM kept WINDOW w AS (PARTITION BY period)
    )
    QUALIFY NOT is_far AND bool_or(is_far) OVER (PARTITION BY period)
),
final AS (
    SELECT period, n_rounds, min(x) AS low, max(x) AS high, avg(x) AS mean, stddev(x) AS deviation
    FROM kept GROUP BY period, n_rounds QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY period)
)
SELECT cnpj_fundo_classe, period, n_ativos, n_ativos NOT BETWEEN low AND high AS is_outlier,
    n_rounds, (n_ativos - mean) / (deviation + 1e-6) AS robust_score
FROM features_monthly JOIN final USING (period)
