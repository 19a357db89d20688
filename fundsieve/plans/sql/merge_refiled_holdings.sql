-- uses: filed_lines
SELECT cnpj_fundo_classe, report_date, max(filing) AS id_doc, count(DISTINCT filing) AS n_filings,
    count(*) FILTER (is_current) AS n_rows, count(*) FILTER (NOT is_current) AS n_superseded,
    coalesce(sum(value) FILTER (is_current), 0)::DOUBLE AS total_posicao
FROM filed_lines GROUP BY cnpj_fundo_classe, report_date
