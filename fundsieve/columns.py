"""Column names shared across jobs. Filing columns use the regulator's original names."""

FUND = "cnpj_fundo_classe"
FUND_NAME = "denom_social"
REPORTED_DAY = "dt_comptc"
FILING_ID = "id_doc"
NET_ASSETS = "vl_patrim_liq"
ASSET = "cd_ativo"
ASSET_CLASS = "tp_aplic"
MARKET_VALUE = "vl_merc_pos_final"
ISSUER = "cpf_cnpj_emissor"
RELATED_PARTY = "emissor_ligado"

# Added during ingestion: the archive's month and the date it was fetched.
PERIOD = "period"
REFERENCE_DATE = "reference_date"

FUND_MONTH = [FUND, PERIOD]

INVESTOR = "investor_id"
