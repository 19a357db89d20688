-- uses: fund_families, ranked_profiles
SELECT period, row_number() OVER w::INT AS place, cnpj_fundo_classe, profile_score, family_size
FROM fund_families JOIN ranked_profiles r USING (cnpj_fundo_classe, period)
WHERE is_best AND profile = 'balanced'
WINDOW w AS (PARTITION BY period ORDER BY r.place) QUALIFY row_number() OVER w <= 5
