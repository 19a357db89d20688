-- uses: scored_features, standard_weights
WITH sheets AS (
    SELECT cnpj_fundo_classe, period AS sheet_period, arg_max(classe, sheet_id) AS classe
    FROM fund_factsheets WHERE classe IS NOT NULL AND period IS NOT NULL GROUP BY ALL
),
scores AS (
    SELECT f.*, sheet_period, (x - avg(x) OVER w) / (stddev(x) OVER w + 1e-6) AS z
    FROM scored_features f
    ASOF JOIN sheets s ON f.cnpj_fundo_classe = s.cnpj_fundo_classe AND period >= sheet_period
    WHERE lower(trim(classe, ' ')) = 'renda fixa'
    WINDOW w AS (PARTITION BY period, metric)
),
weighted AS (
    SELECT cnpj_fundo_classe, period, sheet_period, profile,
        if(count(z) = 6, sum(weight * z), NULL) AS score
    FROM scores JOIN standard_weights USING (metric) GROUP BY ALL
),
ranked AS (
    SELECT *,
        if(score IS NULL, 0,
            dense_rank() OVER (PARTITION BY period, profile ORDER BY round(score, 9) DESC)) AS rank
    FROM weighted
)
SELECT cnpj_fundo_classe, period, sheet_period,
    max(score) FILTER (profile = 'conservative') AS score_conservative,
    max(rank) FILTER (profile = 'conservative') AS rank_conservative,
    max(score) FILTER (profile = 'balanced') AS score_balanced,
    max(rank) FILTER (profile = 'balanced') AS rank_balanced,
    max(score) FILTER (profile = 'institutional') AS score_institutional,
    max(rank) FILTER (profile = 'institutional') AS rank_institutional
FROM ranked GROUP BY ALL
