"""Synthetic input tables dense in edge cases: ties, gaps, cycles and malformed text."""

import datetime
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundsieve.standard import CRITERIA, HOLDINGS_HEADER, PROFILES
from tests.builders import line, make_quote, make_zip

FUNDS = ["", " F", "007", "É", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"] + [
    f"F{number}" for number in range(24)
]
MONTHS = ["202502", "202503", "202508", "202509", "202510"]

_ASSET_CLASSES = ["CRI", "Debêntures", " DEBENTURES", "Títulos Públicos", "Ações", None]
_INVALID_NUMBERS = [
    None,
    "",
    "1,5",
    "7.00D",
    "NaN",
    "Infinity",
    "1e999",
    "-",
    "1.2.3",
    "\t3",
    "0x1p3",
]
_EDGE_CASE_NAMES = [
    'A "quoted", name',
    "two\r\nlines",
    " spaced ",
    "back\\slash\\",
    "",
    "null",
    None,
]
_HOUR = datetime.timedelta(hours=1)

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["sheet_id", "source_id", "response_id", "answer_id", "event_id"], _LONG
    ),
    **dict.fromkeys(
        ["prazo_resgate", "http_status", "likert", "slot", "spec_no"], _INT
    ),
    **dict.fromkeys(
        ["taxa_adm", "taxa_saida", "duracao", "carrego", "amount"], _DOUBLE
    ),
    **dict.fromkeys(
        ["served_at", "answered_at", "event_time", "received_at"], _INSTANT
    ),
    **dict.fromkeys(["periods", "match_values", "adjustments"], _TEXTS),
    "investor_id": _LONG,
    "body": pa.binary(),
    "weights": pa.list_(pa.struct([("metric", _TEXT), ("weight", _DOUBLE)])),
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all input tables to ``data_dir`` as Parquet files."""
    rng = random.Random(seed)
    tables = {
        "fund_holdings": _add_duplicates(
            rng, [*_generate_holdings(rng), *_generate_edge_case_holdings()]
        ),
        "fund_quotes": _add_duplicates(rng, list(_generate_quotes(rng))),
        "fund_factsheets": list(_generate_factsheets(rng)),
        "investor_answers": _add_duplicates(rng, list(_generate_answers(rng))),
        "fund_feedback": _add_duplicates(rng, list(_generate_feedback(rng))),
        **_generate_archive_tables(rng),
        **_build_spec_tables(),
    }
    for name, rows in tables.items():
        columns = dict.fromkeys(column for row in rows for column in row)
        schema = pa.schema(
            [(column, _COLUMN_TYPES.get(column, _TEXT)) for column in columns]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _sample_with_outliers(rng: random.Random, default, *outliers):
    return rng.choice(outliers) if rng.random() < 0.1 else default


def _random_amount(rng: random.Random) -> str | None:
    amount = f"{rng.uniform(-200, 1000):.2f}"
    return _sample_with_outliers(
        rng, amount, "0", " 12 ", "+1.5E2", ".5", "5.", *_INVALID_NUMBERS
    )


def _generate_holdings(rng: random.Random) -> Iterator[dict]:
    for fund in FUNDS:
        for period in rng.sample(MONTHS, 4):
            day = f"2025-{_sample_with_outliers(rng, period, *MONTHS)[4:]}-28"
            net_assets = _sample_with_outliers(
                rng, str(rng.randrange(1, 9) * 1000), "-1", "-5", "0", "N/D", None
            )
            name = _sample_with_outliers(rng, f"Fund {fund}", *_EDGE_CASE_NAMES)
            for _ in range(rng.choice([1, 2, 5, 9, 14])):
                holds_fund = rng.random() < 0.12
                yield line(
                    _sample_with_outliers(rng, fund, fund, None),
                    _random_amount(rng),
                    rng.choice(
                        [*FUNDS, "unknown", None] if holds_fund else [*"ABCDEFGH", None]
                    ),
                    "Cotas de Fundos" if holds_fund else rng.choice(_ASSET_CLASSES),
                    rng.choice(["S", "N", "N", "s", None]),
                    denom_social=_sample_with_outliers(rng, name, *_EDGE_CASE_NAMES),
                    dt_comptc=_sample_with_outliers(
                        rng, day, "2025-02-30", "2025-03-1", None
                    ),
                    id_doc=_sample_with_outliers(
                        rng, "9", "10", "009", "8", "1" * 19, "-3", None
                    ),
                    vl_patrim_liq=net_assets,
                    qt_pos_final=_random_amount(rng),
                    cd_ativo=rng.choice(["01", "1", "", None, *"abcdef"]),
                    ds_ativo=rng.choice(_EDGE_CASE_NAMES),
                    dt_venc=None,
                    emissor=None,
                    period=period,
                    reference_date="2025-04-14" if period < "202504" else "2025-11-10",
                )


def _generate_edge_case_holdings() -> Iterator[dict]:
    fund_shares = "Cotas de Fundos"
    for period in MONTHS[-2:]:
        rows = [
            *(
                line("cancels", value, issuer, "CRI")
                for value, issuer in [(0.1, "A"), (0.2, "B"), (-0.3, "C")]
            ),
            *(
                line("zero", 0, "A"),
                line("no issuer", 5),
                line("self", 5, "self", fund_shares),
            ),
            *(
                line("closed 1", 3, "closed 2", fund_shares),
                line("closed 2", 7, "closed 1", fund_shares),
            ),
            *(
                line("tight 1", 99999, "tight 2", fund_shares),
                line("tight 1", 1, "A", "CRI"),
            ),
            *(
                line("tight 2", 99998, "tight 1", fund_shares),
                line("tight 2", 2, "A", "Ações"),
            ),
            *(
                line(f"twin {n}", 10, asset, cd_ativo=asset)
                for n in range(7)
                for asset in "abcdefgh"
            ),
            *(line("broad", 1, "A", cd_ativo=str(number)) for number in range(90)),
        ]
        yield from ({**row, "period": period} for row in rows)
    yield line("alone", 5, "A", period="202507")
    yield from (line(fund, 5, "A", period="2025-Q1") for fund in FUNDS[:3])


def _generate_quotes(rng: random.Random) -> Iterator[dict]:
    for fund in [*FUNDS[:8], "only quoted", None]:
        price = 10.0
        for offset in range(0, 130, rng.choice([1, 1, 3])):
            day = datetime.date(2025, 7, 20) + datetime.timedelta(offset)
            price *= 1 if fund == "007" else rng.uniform(0.98, 1.025)
            for _ in range(_sample_with_outliers(rng, 1, 0, 2, 3)):
                yield make_quote(
                    fund,
                    _sample_with_outliers(
                        rng, day.isoformat(), day.isoformat(), "31/01/2025", None
                    ),
                    _sample_with_outliers(
                        rng, f"{price:.4f}", "10", "0", "-1", *_INVALID_NUMBERS
                    ),
                    _sample_with_outliers(rng, f"{day:%Y%m}", "202511", "202512"),
                    vl_patrim_liq=_sample_with_outliers(
                        rng, str(rng.randrange(1, 9) * 1000), None, "0"
                    ),
                    **{
                        name: _random_amount(rng)
                        for name in ("captc_dia", "resg_dia", "nr_cotst")
                    },
                )


def _generate_factsheets(rng: random.Random) -> Iterator[dict]:
    for sheet_id in range(220):
        yield {
            "sheet_id": sheet_id,
            "cnpj_fundo_classe": rng.choice([*FUNDS, None]),
            "period": rng.choice([*MONTHS, "202501", None]) if sheet_id else "202512",
            "classe": rng.choice(
                ["Renda Fixa", " RENDA FIXA ", "Ações", "Acoes", "", None]
            ),
            "gestor": rng.choice([*"KLMNO", "k", None]),
            "taxa_adm": rng.choice([0.0, -0.0, 0.5, 1.0, float("nan"), None]),
            "taxa_saida": 0.1,
            "prazo_resgate": rng.choice([0, 1, 30, None]),
            "duracao": rng.choice([rng.random(), None]),
            "carrego": _sample_with_outliers(rng, rng.gauss(10, 2), float("nan"), None),
        }


def _make_timestamp(month: int, hours: int) -> datetime.datetime:
    return datetime.datetime(2025, month, 1, tzinfo=datetime.UTC) + hours * _HOUR


def _generate_answers(rng: random.Random) -> Iterator[dict]:
    for answer_id in range(300):
        yield {
            "answer_id": answer_id,
            "investor_id": rng.randrange(-3, 45),
            "metric": _sample_with_outliers(
                rng, rng.choice(CRITERIA), "SIZE_SCORE", None
            ),
            "likert": _sample_with_outliers(rng, rng.randint(1, 5), 0, 6, None),
            "answered_at": _make_timestamp(1, rng.randrange(3)),
        }


def _generate_feedback(rng: random.Random) -> Iterator[dict]:
    """Generate events at coarse time steps, so many intervals equal or just exceed a threshold."""
    microsecond = datetime.timedelta(microseconds=1)
    for event_id in range(1500):
        event_time = _make_timestamp(
            rng.choice([3, 9, 10, 11]), rng.randrange(-1, 9) * 24
        )
        event_time += _sample_with_outliers(rng, 0, 1, -1) * microsecond
        event_kind = rng.choice(
            ["shown", "shown", "shown", "opened", "invested", "dismissed"]
        )
        yield {
            "event_id": event_id,
            "investor_id": rng.choice(
                [0, 0, rng.randrange(25), _sample_with_outliers(rng, 1, None)]
            ),
            "profile": _sample_with_outliers(
                rng, rng.choice(list(PROFILES)), "unknown", None
            ),
            "cnpj_fundo_classe": rng.choice(
                ["F1", rng.choice([*FUNDS, "elsewhere", None])]
            ),
            "event_kind": _sample_with_outliers(rng, event_kind, "SHOWN", "shared"),
            "slot": _sample_with_outliers(rng, rng.randint(1, 3), 0, None),
            "amount": _sample_with_outliers(
                rng, float(rng.randrange(100)), float("nan"), None
            ),
            "remark": None,
            "event_time": _sample_with_outliers(rng, event_time, event_time, None),
            "received_at": event_time
            + rng.choice([0, 48]) * _HOUR
            + rng.choice([0, 1]) * microsecond,
        }


def _member(rng: random.Random) -> str:
    """Generate a CSV archive member with schema drift and deliberately corrupt records."""
    header = list(HOLDINGS_HEADER)
    header = rng.choice(
        [header, header[::-1], header[1:], [*header, "period", "a.b", "cd_ativo"]]
    )
    edge_case_fields = [
        "NA",
        '""',
        '"N/A"',
        '"a;""b""\r\nc"',
        'in"side',
        " ",
        "\x85",
        '"x"y',
        '"open',
    ]
    edge_case_fields.append("x" * 131073)
    records = [header]
    for _ in range(rng.randrange(8)):
        values = {"CNPJ_FUNDO_CLASSE": rng.choice("PQRST"), "DENOM_SOCIAL": "Fundo É"}
        record = [values.get(name) or str(rng.randrange(9)) for name in header]
        record[rng.randrange(len(record))] = rng.choice(
            [*edge_case_fields, *"12345678"]
        )
        records.append(rng.choice([record] * 6 + [record[:4], [*record, ""], []]))
    return rng.choice(["\n", "\r\n", "\r"]).join(map(";".join, records)) + rng.choice(
        ["", "\n"]
    )


def _generate_archive_tables(rng: random.Random) -> dict[str, list[dict]]:
    period_lists = [
        MONTHS,
        [*MONTHS, None, MONTHS[-1]],
        MONTHS,
        MONTHS,
        MONTHS,
        MONTHS[:2],
        [],
        None,
    ]
    datasets = ["cda"] * 4 + ["odd/../name", "gone", "cda", "cda"]
    sources = [
        {
            "source_id": source_id,
            "dataset": dataset,
            "base_url": f"https://host{source_id}.example/",
            "filename_template": "{period}/x_{period}.zip",
            "periods": periods,
        }
        for source_id, (dataset, periods) in enumerate(zip(datasets, period_lists))
    ]
    urls = [
        f"https://host{n}.example/{month}/x_{month}.zip"
        for n in range(5)
        for month in MONTHS
    ]
    responses = []
    for response_id in range(70):
        valid_zip = make_zip(
            {"notes.txt": "", "B.CSV": _member(rng), "a.csv": _member(rng)}
        )
        invalid_bodies = [
            None,
            b"<html>",
            valid_zip[:-30],
            valid_zip.replace(b"DENOM", b"XENOM", 1),
        ]
        invalid_bodies += [
            make_zip({"x.txt": ""}),
            make_zip({"x.csv": "\n\n", "y.csv": _member(rng)}),
        ]
        responses.append(
            {
                "response_id": response_id,
                "url": rng.choice(urls),
                "served_at": _make_timestamp(12, -response_id),
                "http_status": _sample_with_outliers(rng, 200, 404, None),
                "body": rng.choice([valid_zip, valid_zip, rng.choice(invalid_bodies)]),
            }
        )
    return {"fetch_sources": sources, "archive_responses": responses}


def _build_spec_tables() -> dict[str, list[dict]]:
    features = [
        ("size", "cda", "max", "vl_patrim_liq", None, ["log", "coalesce"]),
        ("Size", "cda", "sum", "qt_pos_final", None, None),
        ("size", "cotas", "nunique", "dt_comptc", None, []),
        ("period", "cotas", "isin", "nr_cotst", ["0", None, ""], ["log", "clip"]),
        ("no.list", "cda", "isin", "tp_aplic", None, None),
        ("raw share", "cda", "class_share", None, ["CRI"], None),
        ("no classes", "cda", "class_share", None, None, ["coalesce"]),
        ("related", "cda", "related_share", None, None, ["clip", "coalesce"]),
        ("hhi", "cda", "hhi", None, None, ["coalesce", "log"]),
    ]
    scores = [
        (
            "fee",
            1,
            "zscore",
            "taxa_adm",
            ["coalesce", "invert", "invert", None, "clip"],
        ),
        ("Fee", 2, "zscore", "fee", None),
        ("same number", 2, "zscore", "Fee", ["coalesce"]),
        ("period", 3, "zscore", "Fee", ["invert"]),
        ("constant", 4, "zscore", "taxa_saida", []),
        ("wrong case", 5, "zscore", "CARREGO", ["coalesce"]),
        ("not a measure", 6, "zscore", "sheet_id", None),
        ("nothing", 7, "zscore", None, None),
    ]
    profiles = [
        (
            "a.b",
            1,
            [("size_score", 2.0), ("size_score", 1.0), (None, 1.0), ("log_aum", None)],
        ),
        ("A.B", 2, [("score_a.b", 0.5), ("n_ativos", 1.0), ("credit_risk_score", 0.0)]),
        ("same number", 2, [("score_A.B", 1.0), ("rank_a.b", 1.0), None]),
        ("short", 3, [("size_score", 0.1), ("diversification_score", -0.3)]),
        (
            "cancels",
            4,
            [("size_score", 0.1), ("size_score", 0.2), ("credit_risk_score", -0.3)],
        ),
        ("blank", 5, None),
    ]
    tables = {
        "feature_specs": (
            "feature dataset method_name source_column match_values adjustments",
            features,
        ),
        "score_specs": ("score_name spec_no score_type feature adjustments", scores),
        "profile_specs": ("profile spec_no weights", profiles),
    }
    return {
        table: [dict(zip(columns.split(), row)) for row in rows]
        for table, (columns, rows) in tables.items()
    }
