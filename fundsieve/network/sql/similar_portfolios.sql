WITH assets AS (
    SELECT *, count(*) OVER (PARTITION BY fund, period) AS size
    FROM (SELECT DISTINCT cnpj_fundo_classe AS fund, period, cd_ativo FROM fund_holdings)
    WHERE cd_ativo IS NOT NULL QUALIFY size >= 5
)
SELECT period, a.fund AS fund_a, b.fund AS fund_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM assets a JOIN assets b USING (period, cd_ativo)
WHERE a.fund < b.fund
GROUP BY period, a.fund, b.fund, a.size, b.size HAVING similarity >= 0.6
