"""Builders for small test inputs. All values are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.model import FEED_TYPES, RAW_TYPES

HEADER = ",".join(RAW_TYPES)

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], column_types: Mapping[str, str]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], **column_types: str
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return spark.createDataFrame(make_arrow_table(rows, column_types), schema)


def make_raw_row(**overrides) -> dict:
    """Build a raw row from default values and the given column overrides."""
    return {
        "anomes": 202301,
        "pag_pfpj": "PF",
        "rec_pfpj": "PJ",
        "pag_regiao": "SUL",
        "rec_regiao": "NORTE",
        "pag_idade": "entre 30 e 39 anos",
        "rec_idade": "Não se aplica",
        "formainiciacao": "Chave",
        "natureza": "P2B",
        "finalidade": "Compra",
        "valor": "10,00",
        "quantidade": 1,
    } | overrides


def make_revision_message(
    revision_id: int,
    published: str | None,
    change_kind: str | None = "U",
    received: str | None = None,
    **overrides,
) -> dict:
    """Build a revision feed message. `received` defaults to `published`."""
    return {
        "revision_id": revision_id,
        "published_at": published and datetime.fromisoformat(published),
        "received_at": datetime.fromisoformat(received or published),
        "change_kind": change_kind,
    } | make_raw_row(**overrides)


def make_csv_line(**overrides) -> str:
    """Serialize a row from `make_raw_row` as a CSV record in `HEADER` column order."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(make_raw_row(**overrides).values())
    return buffer.getvalue()


def make_line_rows(
    files: Mapping[str, Sequence[str]], extract_year: int = 2023
) -> list[dict]:
    return [
        {
            "file_name": name,
            "extract_year": extract_year,
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_raw_extract(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, rows, **RAW_TYPES)


def make_year_extract(spark: SparkSession, year: int, rows_per_month: int) -> DataFrame:
    """Build a single-partition extract of default raw rows, with months assigned round-robin."""
    values = make_raw_row(anomes=year * 100 + 1 + F.col("id") % 12)
    columns = [
        F.lit(values[name]).cast(dtype).alias(name) for name, dtype in RAW_TYPES.items()
    ]
    return spark.range(0, 12 * rows_per_month, 1, 1).select(*columns)


def feed(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_dataframe(spark, messages, **FEED_TYPES)


def to_money(amount: object) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))
