-- uses: rankings_monthly
WITH RECURSIVE held AS (
    SELECT h.period, h.cnpj_fundo_classe AS one, cpf_cnpj_emissor AS other
    FROM fund_holdings h
    JOIN rankings_monthly r ON r.cnpj_fundo_classe = cpf_cnpj_emissor AND r.period = h.period
    WHERE tp_aplic = 'Cotas de Fundos' AND h.cnpj_fundo_classe IS NOT NULL
),
links AS (SELECT period, one, other FROM held UNION SELECT period, other, one FROM held),
reached AS (
    SELECT cnpj_fundo_classe, period, cnpj_fundo_classe AS one FROM rankings_monthly
    UNION
    SELECT cnpj_fundo_classe, period, other FROM reached JOIN links USING (period, one)
)
SELECT f.*,
    rank_balanced > 0 AND row_number() OVER (
        PARTITION BY period, family_id ORDER BY nullif(rank_balanced, 0), cnpj_fundo_classe
    ) = 1 AS is_best
FROM (
    SELECT cnpj_fundo_classe, period, min(one) AS family_id, count(*) AS family_size
    FROM reached GROUP BY ALL
) f
JOIN rankings_monthly USING (cnpj_fundo_classe, period)
