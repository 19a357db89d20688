-- One row per ranked fund, period and criterion.
-- uses: rankings_monthly
SELECT cnpj_fundo_classe, period, metric, score
FROM rankings_monthly UNPIVOT (score FOR metric IN (COLUMNS('_score$')))
WHERE rank_balanced > 0
