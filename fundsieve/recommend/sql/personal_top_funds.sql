-- uses: questionnaire_weights, current_criteria
SELECT investor_id,
    row_number() OVER (
        PARTITION BY investor_id ORDER BY round(sum(weight * score), 9) DESC, cnpj_fundo_classe
    )::INT AS place,
    cnpj_fundo_classe, sum(weight * score) AS utility
FROM questionnaire_weights JOIN current_criteria USING (metric)
GROUP BY investor_id, cnpj_fundo_classe QUALIFY place <= 5
