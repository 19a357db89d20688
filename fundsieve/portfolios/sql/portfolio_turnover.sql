-- uses: parsed_holdings
WITH weights AS (
    SELECT cnpj_fundo_classe, period, cd_ativo,
        sum(value) / sum(sum(value)) OVER (PARTITION BY cnpj_fundo_classe, period) AS weight,
        dense_rank() OVER (PARTITION BY cnpj_fundo_classe ORDER BY period) AS step
    FROM parsed_holdings WHERE cnpj_fundo_classe IS NOT NULL AND cd_ativo IS NOT NULL AND value > 0
    GROUP BY cnpj_fundo_classe, period, cd_ativo
)
SELECT cnpj_fundo_classe, max(new.period) AS period, max(old.period) AS previous_period,
    count(*) - count(old.weight) AS n_entered, count(*) - count(new.weight) AS n_exited,
    sum(abs(coalesce(new.weight, 0) - coalesce(old.weight, 0))) / 2 AS turnover
FROM weights new
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM weights) old
    USING (cnpj_fundo_classe, step, cd_ativo)
GROUP BY cnpj_fundo_classe, step HAVING count(new.weight) > 0 AND count(old.weight) > 0
