-- The standard features under each way of grouping the holdings. Concentration is over `member`.
-- uses: parsed_holdings, filed_lines, latest_sheets
WITH grouped AS (
    SELECT 'fetch' AS entity, [cnpj_fundo_classe, denom_social, reference_date] AS keys,
        cpf_cnpj_emissor AS member, *
    FROM parsed_holdings
    UNION ALL BY NAME
    SELECT 'month' AS entity, [cnpj_fundo_classe, period] AS keys, cpf_cnpj_emissor AS member, *
    FROM parsed_holdings
    UNION ALL BY NAME
    SELECT 'issuer' AS entity, [cpf_cnpj_emissor, period] AS keys, cnpj_fundo_classe AS member, *
    FROM parsed_holdings
    UNION ALL BY NAME
    SELECT 'manager' AS entity, [gestor, period] AS keys, cpf_cnpj_emissor AS member, h.*
    FROM parsed_holdings h JOIN latest_sheets USING (cnpj_fundo_classe, period)
    UNION ALL BY NAME
    SELECT 'report' AS entity, [cnpj_fundo_classe, strftime(report_date, '%Y%m')] AS keys,
        cpf_cnpj_emissor AS member, *
    FROM filed_lines WHERE is_current
),
sums AS (
    SELECT entity, keys, max(net_assets) AS patrimonio_liq,
        coalesce(sum(value), 0)::DOUBLE AS total,
        coalesce(sum(value) FILTER (is_credit), 0)::DOUBLE AS credit,
        coalesce(sum(value) FILTER (is_related), 0)::DOUBLE AS related,
        count(DISTINCT cd_ativo) AS n_ativos, count(DISTINCT member) AS n_emissores
    FROM grouped WHERE list_count(keys) = len(keys) GROUP BY ALL
),
members AS (
    SELECT entity, keys, member, coalesce(sum(value), 0) AS held
    FROM grouped WHERE member IS NOT NULL GROUP BY ALL
),
concentration AS (
    SELECT entity, keys,
        CASE WHEN bool_and(held = 0) THEN 0 WHEN sum(held) = 0 THEN 1
            ELSE least(sum(held::DOUBLE ** 2) / sum(held)::DOUBLE ** 2, 1) END AS issuer_hhi
    FROM members GROUP BY ALL
)
SELECT entity, keys, patrimonio_liq,
    CASE WHEN patrimonio_liq > -1 THEN ln(1 + patrimonio_liq) END AS log_aum,
    total AS total_posicao, n_ativos, n_emissores,
    CASE WHEN total <> 0 THEN least(greatest(credit / total, 0), 1)
        WHEN credit > 0 THEN 1 WHEN credit < 0 THEN 0 END AS credito_share,
    CASE WHEN total <> 0 THEN least(greatest(related / total, 0), 1)
        WHEN related > 0 THEN 1 WHEN related < 0 THEN 0 END AS related_party_share,
    issuer_hhi
FROM sums LEFT JOIN concentration USING (entity, keys)
