-- uses: parsed_holdings
WITH positive AS (SELECT cnpj_fundo_classe, period, value FROM parsed_holdings WHERE value > 0),
inequality AS (
    SELECT cnpj_fundo_classe, period,
        sum(abs(a.value - b.value))::DOUBLE / (2 * sum(a.value)::DOUBLE) AS position_gini
    FROM positive a JOIN positive b USING (cnpj_fundo_classe, period) GROUP BY ALL
)
SELECT cnpj_fundo_classe, period, coalesce(sum(value), 0)::DOUBLE AS total_posicao,
    median(value::DOUBLE) AS median_position, position_gini
FROM parsed_holdings LEFT JOIN inequality USING (cnpj_fundo_classe, period)
WHERE cnpj_fundo_classe IS NOT NULL GROUP BY ALL
