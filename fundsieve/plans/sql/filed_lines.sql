-- The usable holdings rows, marked as current if no later filing covers their report.
-- uses: parsed_holdings
SELECT *, id_doc::BIGINT AS filing,
    filing = max(filing) OVER (PARTITION BY cnpj_fundo_classe, report_date) AS is_current
FROM parsed_holdings
WHERE cnpj_fundo_classe IS NOT NULL AND report_date IS NOT NULL
    AND regexp_full_match(id_doc, '[0-9]{1,18}')
