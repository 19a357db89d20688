"""Builders for small test input tables and archives. All data is synthetic."""

import datetime
import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsieve.sources.catalog import SCHEMAS
from fundsieve.sources.tables import create_literal_df
from fundsieve.standard import CRITERIA


def make_input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input table from dict rows, filling missing columns with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_literal_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def line(fund, value, issuer=None, asset_class=None, related=None, **overrides) -> dict:
    """Build a holdings row, defaulting to the first filing for January 2025."""
    return {
        "cnpj_fundo_classe": fund,
        "denom_social": fund and f"Fund {fund}",
        "dt_comptc": "2025-01-31",
        "id_doc": "1",
        "vl_patrim_liq": "1000",
        "vl_merc_pos_final": None if value is None else str(value),
        "cpf_cnpj_emissor": issuer,
        "tp_aplic": asset_class,
        "emissor_ligado": related,
        "period": "202501",
        "reference_date": "2025-02-10",
        **overrides,
    }


def make_quote(fund, day, price, period="202501", **overrides) -> dict:
    """Build a raw quote row."""
    keys = {"cnpj_fundo_classe": fund, "dt_comptc": day, "period": period}
    return {**keys, "vl_quota": str(price), "reference_date": "2025-02-10", **overrides}


def make_answers(spark: SparkSession, likert_scores: list[list[int]]) -> DataFrame:
    """Build one completed questionnaire per investor, with investor IDs starting at 0."""
    answered_at = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
    answers = [
        (n, *answer)
        for n, scores in enumerate(likert_scores)
        for answer in zip(CRITERIA, scores)
    ]
    rows = [
        (answer_id, *answer, answered_at) for answer_id, answer in enumerate(answers)
    ]
    return create_literal_df(spark, rows, SCHEMAS["investor_answers"])


def make_zip(members: dict[str, str]) -> bytes:
    """Build an uncompressed ZIP archive of Latin-1 encoded text files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each data file under a directory."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}
