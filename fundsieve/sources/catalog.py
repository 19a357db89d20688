"""Input tables for the built-in jobs, each stored as Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def _string_columns_ddl(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


SCHEMAS = {
    "fund_holdings": _string_columns_ddl(
        "cnpj_fundo_classe denom_social dt_comptc id_doc vl_patrim_liq tp_aplic emissor_ligado"
        " qt_pos_final vl_merc_pos_final cd_ativo ds_ativo dt_venc cpf_cnpj_emissor emissor"
        " period reference_date"
    ),
    "fund_quotes": _string_columns_ddl(
        "cnpj_fundo_classe dt_comptc vl_quota vl_patrim_liq captc_dia resg_dia nr_cotst"
        " period reference_date"
    ),
    "fund_factsheets": (
        "sheet_id bigint, cnpj_fundo_classe string, period string, classe string, gestor string,"
        " taxa_adm double, taxa_saida double, prazo_resgate int, duracao double, carrego double"
    ),
    "fetch_sources": (
        "source_id bigint, dataset string, base_url string, filename_template string,"
        " periods array<string>"
    ),
    "archive_responses": (
        "response_id bigint, url string, served_at timestamp, http_status int, body binary"
    ),
    "investor_answers": (
        "answer_id bigint, investor_id bigint, metric string, likert int, answered_at timestamp"
    ),
    "fund_feedback": (
        "event_id bigint, investor_id bigint, profile string, cnpj_fundo_classe string,"
        " event_kind string, slot int, amount double, remark string, event_time timestamp,"
        " received_at timestamp"
    ),
    "feature_specs": (
        "feature string, dataset string, method_name string, source_column string,"
        " match_values array<string>, adjustments array<string>"
    ),
    "score_specs": (
        "score_name string, spec_no int, score_type string, feature string,"
        " adjustments array<string>"
    ),
    "profile_specs": (
        "profile string, spec_no int, weights array<struct<metric: string, weight: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
