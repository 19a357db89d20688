-- uses: features_monthly
SELECT *, (mean - lag(mean) OVER w) / (lag(deviation) OVER w + 1e-6) AS mean_shift
FROM (
    SELECT period, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
        avg(x) AS mean, stddev(x) AS deviation, median(x) AS median
    FROM features_monthly
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (cnpj_fundo_classe, period))))
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY feature ORDER BY period)
