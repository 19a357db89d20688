SELECT sheet_id,
    if(yield IS NULL, 0, dense_rank() OVER (ORDER BY yield DESC)) AS rank_carrego,
    if(fee IS NULL, 0, dense_rank() OVER (ORDER BY fee)) AS rank_taxa_adm,
    if(prazo_resgate IS NULL, 0, dense_rank() OVER (ORDER BY prazo_resgate)) AS rank_prazo_resgate
FROM (
    SELECT *, if(isnan(carrego), NULL, carrego) AS yield, if(isnan(taxa_adm), NULL, taxa_adm) AS fee
    FROM fund_factsheets
)
