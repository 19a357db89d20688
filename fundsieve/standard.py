"""The standard model: eight features, six criteria and three investor profiles."""

from dataclasses import replace

from fundsieve.columns import (
    ASSET,
    ASSET_CLASS,
    FUND,
    FUND_NAME,
    ISSUER,
    MARKET_VALUE,
    NET_ASSETS,
    PERIOD,
    REFERENCE_DATE,
    RELATED_PARTY,
)
from fundsieve.manifest import FeatureSpec, Manifest, ProfileSpec

# Dataset names for monthly portfolio filings and daily quotes, and their catalog tables.
HOLDINGS = "cda"
QUOTES = "cotas"
DATASET_TABLES = {HOLDINGS: "fund_holdings", QUOTES: "fund_quotes"}

# The standard CSV header of a holdings archive.
HOLDINGS_HEADER = (
    "CNPJ_FUNDO_CLASSE",
    "DENOM_SOCIAL",
    "DT_COMPTC",
    "VL_PATRIM_LIQ",
    "TP_APLIC",
    "EMISSOR_LIGADO",
    "VL_MERC_POS_FINAL",
    "CD_ATIVO",
    "DS_ATIVO",
    "CPF_CNPJ_EMISSOR",
)

# Asset class labels used in the filings for private credit and for shares of other funds.
CREDIT_CLASSES = ("Debêntures", "Cédula de Crédito", "CRI", "CRA", "Notas Promissórias")
FUND_SHARES_CLASS = "Cotas de Fundos"

# Each feature's method, arguments and adjustments.
_FEATURE_DEFINITIONS = {
    "patrimonio_liq": ("max", [NET_ASSETS], []),
    "log_aum": ("max", [NET_ASSETS], ["log"]),
    "total_posicao": ("sum", [MARKET_VALUE], []),
    "n_ativos": ("nunique", [ASSET], []),
    "n_emissores": ("nunique", [ISSUER], []),
    "credito_share": ("class_share", [CREDIT_CLASSES], ["clip"]),
    "related_party_share": ("related_share", [], ["clip"]),
    "issuer_hhi": ("hhi", [], ["clip", "coalesce"]),
}

# The holdings columns required by the standard features.
FEATURE_INPUTS = (NET_ASSETS, MARKET_VALUE, ASSET, ISSUER, ASSET_CLASS, RELATED_PARTY)

# Each criterion's feature and adjustments. Risk scores are inverted so higher is always better.
_CRITERIA_DEFINITIONS = {
    "size_score": ("log_aum", []),
    "diversification_score": ("n_ativos", []),
    "issuer_diversification_score": ("n_emissores", []),
    "credit_risk_score": ("credito_share", ["invert"]),
    "governance_risk_score": ("related_party_share", ["invert"]),
    "concentration_risk_score": ("issuer_hhi", ["invert"]),
}

# Each profile's weights, in the same order as the criteria.
_PROFILE_WEIGHTS = {
    "conservative": (0.25, 0.20, 0.20, 0.15, 0.10, 0.10),
    "balanced": (0.20, 0.15, 0.15, 0.20, 0.15, 0.15),
    "institutional": (0.30, 0.20, 0.20, 0.10, 0.10, 0.10),
}

FEATURES = tuple(_FEATURE_DEFINITIONS)
CRITERIA = tuple(_CRITERIA_DEFINITIONS)
PROFILES = {
    name: dict(zip(CRITERIA, weights)) for name, weights in _PROFILE_WEIGHTS.items()
}

STANDARD_DOCUMENT = {
    "feature": {
        "group_keys": [FUND, FUND_NAME, REFERENCE_DATE],
        "feature_registry": {
            HOLDINGS: {
                name: {"method": method, "args": args, "adjustment": adjustments}
                for name, (method, args, adjustments) in _FEATURE_DEFINITIONS.items()
            },
            QUOTES: {},
        },
    },
    "score": {
        name: {
            "type": "zscore",
            "args": {"feature": feature},
            "adjustment": adjustments,
        }
        for name, (feature, adjustments) in _CRITERIA_DEFINITIONS.items()
    },
    "profile": PROFILES,
}

# One row per fund, name and fetch date; scored within each fetch date and ranked globally.
STANDARD_MODEL = Manifest.from_document(STANDARD_DOCUMENT)

# One row per fund and month; scored and ranked within each month.
MONTHLY_MODEL = replace(
    STANDARD_MODEL,
    group_keys=(FUND, PERIOD),
    cross_section=(PERIOD,),
    rank_within=(PERIOD,),
)


def get_standard_features(*names: str) -> tuple[FeatureSpec, ...]:
    """Return the named standard feature specs, for models that use only a subset."""
    specs = {spec.name: spec for spec in STANDARD_MODEL.features[HOLDINGS]}
    return tuple(specs[name] for name in names)


def get_standard_profile(name: str) -> ProfileSpec:
    """Return the standard profile with the given name."""
    return ProfileSpec(name, tuple(PROFILES[name].items()))
