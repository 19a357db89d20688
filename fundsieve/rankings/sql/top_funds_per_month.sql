-- uses: ranked_profiles, usual_names
SELECT period, profile, place::INT AS place, cnpj_fundo_classe, denom_social, profile_score,
    profile_rank
FROM ranked_profiles LEFT JOIN usual_names USING (cnpj_fundo_classe, period)
WHERE place <= 5
