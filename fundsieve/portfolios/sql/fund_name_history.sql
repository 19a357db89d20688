-- uses: usual_names
SELECT cnpj_fundo_classe, min(period) AS first_period, max(period) AS last_period, denom_social,
    count(*) AS n_periods, bool_or(from_last = 1) AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_fundo_classe ORDER BY period DESC) AS from_last,
        row_number() OVER (PARTITION BY cnpj_fundo_classe, denom_social ORDER BY period DESC)
            AS from_last_of_name
    FROM usual_names
)
GROUP BY cnpj_fundo_classe, denom_social, from_last - from_last_of_name
