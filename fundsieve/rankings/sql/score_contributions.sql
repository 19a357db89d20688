-- uses: ranked_criteria, standard_weights
SELECT cnpj_fundo_classe, period, profile, metric, weight, weight * score AS contribution,
    row_number() OVER (
        PARTITION BY cnpj_fundo_classe, period, profile
        ORDER BY round(weight * score, 9) DESC, metric
    )::INT AS driver_no
FROM ranked_criteria JOIN standard_weights USING (metric)
