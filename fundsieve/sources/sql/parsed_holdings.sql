-- All holdings rows with typed values. Amounts are decimals, so that sums cancel exactly.
-- uses: numbers, days
SELECT h.*, v.number::DECIMAL(38, 6) AS value, n.number AS net_assets, d.day AS report_date,
    coalesce(
        tp_aplic IN ('Debêntures', 'Cédula de Crédito', 'CRI', 'CRA', 'Notas Promissórias'), false
    ) AS is_credit,
    coalesce(emissor_ligado = 'S', false) AS is_related
FROM fund_holdings h
LEFT JOIN numbers v ON v.text = vl_merc_pos_final
LEFT JOIN numbers n ON n.text = vl_patrim_liq
LEFT JOIN days d ON d.text = dt_comptc
