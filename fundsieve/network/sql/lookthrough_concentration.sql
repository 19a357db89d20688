-- uses: parsed_holdings
WITH RECURSIVE direct AS (
    SELECT cnpj_fundo_classe AS fund, period, cpf_cnpj_emissor AS issuer,
        sum(value) / sum(sum(value)) OVER (PARTITION BY cnpj_fundo_classe, period) AS weight
    FROM parsed_holdings
    WHERE cnpj_fundo_classe IS NOT NULL AND cpf_cnpj_emissor IS NOT NULL AND value > 0
    GROUP BY cnpj_fundo_classe, period, cpf_cnpj_emissor
),
passed AS (
    SELECT *, 0 AS depth FROM direct
    UNION ALL
    SELECT p.fund, p.period, coalesce(d.issuer, p.issuer), sum(p.weight * coalesce(d.weight, 1)),
        depth + 1
    FROM passed p LEFT JOIN direct d ON d.fund = p.issuer AND d.period = p.period
    WHERE depth < 5 GROUP BY ALL
)
SELECT fund AS cnpj_fundo_classe, period, sum(weight ** 2) FILTER (depth = 0) AS direct_hhi,
    sum(weight ** 2) FILTER (depth = 5) AS lookthrough_hhi,
    count(*) FILTER (depth = 5 AND is_open IS NULL) AS n_issuers,
    coalesce(sum(weight) FILTER (depth = 5 AND is_open), 0) AS open_weight
FROM passed
LEFT JOIN (SELECT DISTINCT fund AS issuer, period, true AS is_open FROM direct)
    USING (issuer, period)
GROUP BY ALL
