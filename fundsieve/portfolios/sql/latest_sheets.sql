SELECT * FROM fund_factsheets
QUALIFY sheet_id = max(sheet_id) OVER (PARTITION BY cnpj_fundo_classe, period)
