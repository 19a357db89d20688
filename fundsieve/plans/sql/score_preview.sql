-- uses: score_features
SELECT cnpj_fundo_classe, denom_social, reference_date, COLUMNS('score')
FROM score_features ORDER BY cnpj_fundo_classe, denom_social, reference_date LIMIT 5
