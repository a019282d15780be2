"""Data model for the payment statistics: columns, category values and star schema.

Each row is already a monthly aggregate, so "transactions" always means a sum of quantities, never a row count.
Source column names are Portuguese: `pag` (pagador) is the payer and `rec` (recebedor) the receiver.

A *profile* is a combination of payer and receiver attributes, nature, purpose and channel.
A *cell* is a profile in one period.
"""

from collections.abc import Sequence

from paymart.functions.periods import Scope, month_of, quarter_of, year_of
from paymart.operators.star import Dimension, DimensionLink, Measure, StarSchema

SCOPE = Scope("202301", "202412")
SNAPSHOT_MONTH = SCOPE.last

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Schema of the twelve source columns. Amounts use a decimal comma, so they stay strings until cleaning.
RAW_TYPES = {
    "anomes": "int",
    "pag_pfpj": "string",
    "rec_pfpj": "string",
    "pag_regiao": "string",
    "rec_regiao": "string",
    "pag_idade": "string",
    "rec_idade": "string",
    "formainiciacao": "string",
    "natureza": "string",
    "finalidade": "string",
    "valor": "string",
    "quantidade": "bigint",
}
EXTRACT_TYPES = {
    "extract_2023": RAW_TYPES | {"quantidade": "int"},
    "extract_2024": RAW_TYPES,
}
CATEGORY_COLUMNS = (
    "pag_regiao",
    "rec_regiao",
    "formainiciacao",
    "natureza",
    "finalidade",
)

# Schema of a revision feed message: envelope fields plus the source columns of the revised cell.
FEED_TYPES = {
    "revision_id": "bigint",
    "published_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "change_kind": "string",
} | RAW_TYPES

# The publisher's placeholders for a missing category, upper-cased and keyed by replacement label.
NOT_INFORMED = "NOT INFORMED"
PLACEHOLDERS = {
    NOT_INFORMED: ("", "NÃO INFORMADO", "NAO INFORMADO"),
    "NOT AVAILABLE": ("NÃO DISPONÍVEL", "NAO DISPONIVEL"),
    "NOT APPLICABLE": ("NÃO SE APLICA", "NAO SE APLICA"),
}

AgeRules = Sequence[tuple[str, str]]

# Maps patterns in the publisher's age descriptions to age groups. Group labels use en dashes.
AGE_RULES = (
    ("até 19", "<20"),
    ("20 e 29", "20–29"),
    ("30 e 39", "30–39"),
    ("40 e 49", "40–49"),
    ("50 e 59", "50–59"),
    ("^60", "60+"),
)
UNKNOWN_AGE = "Not informed"
AGE_GROUPS = (*(group for _, group in AGE_RULES), UNKNOWN_AGE)

# AGE_RULES classifies "mais de 60 anos" as unknown. These rules fix that, but they change historical figures.
CORRECTED_AGE_RULES = (*AGE_RULES, ("mais de 60", "60+"))

# The five regions of the country.
REGIONS = ("NORTE", "NORDESTE", "SUDESTE", "SUL", "CENTRO-OESTE")

# Maps each profile attribute to its cleaned source column.
PROFILE_SOURCES = {
    "payer_person_type": "pag_pfpj",
    "payer_age_group": "pag_age_group",
    "payer_region": "pag_regiao",
    "receiver_person_type": "rec_pfpj",
    "receiver_age_group": "rec_age_group",
    "receiver_region": "rec_regiao",
    "nature": "natureza",
    "purpose": "finalidade",
    "channel": "formainiciacao",
}
PROFILE = tuple(PROFILE_SOURCES)
CELL_KEYS = ("anomes", *PROFILE)
CATEGORIES = ("nature", "purpose", "channel")

TIME = Dimension(
    "mart_time",
    "id_tempo",
    ("anomes",),
    {"ano": year_of, "mes": month_of, "trimestre": quarter_of},
)
USER = Dimension("mart_user", "id_usuario", ("tipo_pessoa", "faixa_etaria"))
REGION = Dimension("mart_region", "id_regiao", ("papel", "regiao"))
NATURE = Dimension("mart_nature", "id_natureza", ("natureza",))
PURPOSE = Dimension("mart_purpose", "id_finalidade", ("finalidade",))
CHANNEL = Dimension("mart_channel", "id_forma_iniciacao", ("forma_iniciacao",))

_USER_NAMES = {"person_type": "tipo_pessoa", "age_group": "faixa_etaria"}

PAYMENTS = StarSchema(
    fact_table="mart_fact",
    links=(
        DimensionLink(
            "id_tempo",
            TIME,
            {"anomes": "anomes", "ano": "ano", "mes": "mes", "trimestre": "trimestre"},
        ),
        DimensionLink("id_usuario_pagador", USER, _USER_NAMES, role="Payer"),
        DimensionLink("id_usuario_recebedor", USER, _USER_NAMES, role="Receiver"),
        DimensionLink(
            "id_regiao_pagador",
            REGION,
            {"region": "regiao"},
            role="Payer",
            fixed={"papel": "Pagador"},
        ),
        DimensionLink(
            "id_regiao_recebedor",
            REGION,
            {"region": "regiao"},
            role="Receiver",
            fixed={"papel": "Recebedor"},
        ),
        DimensionLink("id_natureza", NATURE, {"nature": "natureza"}),
        DimensionLink("id_finalidade", PURPOSE, {"purpose": "finalidade"}),
        DimensionLink("id_forma_iniciacao", CHANNEL, {"channel": "forma_iniciacao"}),
    ),
    measures=(
        Measure("quantidade_transacoes", "bigint", "total_transactions", "bigint"),
        Measure("valor_total", MONEY, "total_value_brl", MONEY_TOTAL),
    ),
    missing_label=NOT_INFORMED,
)
MEASURES = tuple(measure.column for measure in PAYMENTS.measures)
