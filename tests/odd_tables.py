"""Copy a data directory and add synthetic edge-case rows that generated data rarely contains."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paymart.model import PAYMENTS
from tests.samples import (
    HEADER,
    make_csv_line,
    make_line_rows,
    make_revision_message,
    to_money,
    make_raw_row,
)

_MAX_MONEY_TEXT = "9.999.999.999.999.999,99"

_SHARED_ROWS = [
    dict.fromkeys(make_raw_row()),
    dict.fromkeys(make_raw_row()) | {"anomes": 202412},
    *[
        make_raw_row(anomes=period)
        for period in (
            -202301,
            2024,
            20231,
            2024119,
            2024120,
            202300,
            202413,
            2**31 - 1,
        )
    ],
    *[
        make_raw_row(pag_pfpj=payer_type, finalidade=' "a", b\\ ')
        for payer_type in (None, "NOT INFORMED", "")
    ],
    *[
        make_raw_row(valor=text)
        for text in (
            "-0,004",
            "0,005",
            "+1 234,5",
            "12.5",
            "12. 5 ",
            ",5",
            "5,",
            "-",
            "1,2,3",
        )
    ],
]
_OLDER_ROWS = [
    *[
        make_raw_row(anomes=period, finalidade="Overflow", valor=_MAX_MONEY_TEXT)
        for period in (202304, 202305)
    ]
    * 2,
    make_raw_row(anomes=202306, finalidade="Other", valor="-7,00", quantidade=None),
    *[make_raw_row(anomes=202306, finalidade="Other", valor="7,00", quantidade=None)]
    * 2,
]
_NEWER_ROWS = [
    make_raw_row(anomes=202305, finalidade="Overflow", valor=f"-{_MAX_MONEY_TEXT}"),
    *[
        make_raw_row(anomes=202412, natureza=f"TIED {i}", valor="55,55")
        for i in range(12)
    ],
    *[
        make_raw_row(anomes=202411, finalidade="Even", valor=f"{amount},00")
        for amount in (1, *range(20, 30), 900)
    ],
]

_EDGE_CASE_MESSAGES = [
    make_revision_message(
        900_001, "2023-03-31 23:59:59.999999", received="2023-04-01 00:00:00"
    ),
    *[
        make_revision_message(
            900_002, "2023-04-01 00:00:00", "D", valor=None, quantidade=None
        )
    ]
    * 3,
    make_revision_message(
        900_003, "2023-04-01 00:00:00", pag_regiao=" sul ", valor="n/d"
    ),
    make_revision_message(
        900_004,
        "2023-02-10 10:00:00",
        received="2023-02-10 11:00:00",
        finalidade="New label",
    ),
    make_revision_message(
        900_005,
        "2023-02-10 10:00:00",
        received="2023-02-10 11:00:00.000001",
        finalidade="New label",
    ),
    make_revision_message(900_006, "2023-02-11 10:00:00", "u"),
    make_revision_message(
        900_007, None, received="2023-02-11 10:00:00", natureza="X2X"
    ),
    make_revision_message(900_008, "2025-07-01 00:00:00", "D", anomes=2024119),
]

# Intentionally malformed input files.
_EDGE_CASE_FILES = {
    "quoting.csv": [
        HEADER,
        make_csv_line(finalidade='say "hi", twice'),
        make_csv_line(finalidade='"'),
        make_csv_line(finalidade="x").replace(",x,", ',"x"y,'),
        make_csv_line(finalidade="x").replace(",x,", ',x"y,'),
        make_csv_line(finalidade="x").replace(",x,", ', "x",'),
        make_csv_line(finalidade="x").replace(",x,", ',"",'),
        make_csv_line() + ',"',
        "," * 11,
        " ",
        "",
        HEADER,
        HEADER.upper(),
    ],
    "numbers.csv": [
        HEADER,
        *[
            make_csv_line(anomes=text)
            for text in ("+202301", "0202302", " 202301", "202301.0", 2**31, "٢٠٢٣٠١")
        ],
        *[
            make_csv_line(anomes=1, quantidade=text)
            for text in (2**62, -(2**62), 2**63, "1e3", "-")
        ],
    ],
    "commas.csv": [
        HEADER,
        *[
            make_csv_line(valor=text).replace('"', "")
            for text in ("1.234,56", " -5,0\t", "1,2,3")
        ],
    ],
    "dots.csv": [
        HEADER,
        *[
            make_csv_line(valor=text)
            for text in ("1234.56", "7.5", "1.234", "1,234.50")
        ],
    ],
    "twice.csv": [HEADER + ",VALOR", make_csv_line() + ",1"],
    "extras.csv": ["note,NOTE," + HEADER, "1.5,.5e-3," + make_csv_line()],
    "blank_first.csv": ["", HEADER, make_csv_line()],
    "broken_header.csv": ['"' + HEADER, make_csv_line()],
}


def write(source: Path, target: Path) -> Path:
    """Copy the project's tables from `source` to `target`, appending the edge-case rows."""
    table_paths = {path.stem: path for path in source.glob("*.parquet")}
    extra_rows = {
        "extract_2023": _SHARED_ROWS * 2 + _OLDER_ROWS,
        "extract_2024": _SHARED_ROWS * 3 + _NEWER_ROWS,
        "revision_feed": _EDGE_CASE_MESSAGES,
        "landing_lines": _build_line_rows(),
        "upload_lines": [],
        "line_repairs": [],
        "region_indicators": [],
        PAYMENTS.fact_table: _build_fact_rows(
            pq.read_table(table_paths[PAYMENTS.fact_table])
        ),
    }
    for dimension in PAYMENTS.dimensions:
        first, second, third = (
            pq.read_table(table_paths[dimension.table]).slice(0, 3).to_pylist()
        )
        null_key_row = third | {dimension.key: None}
        extra_rows[dimension.table] = [
            first,
            second | {dimension.key: third[dimension.key]},
            null_key_row,
            null_key_row,
        ]
    for name, rows in extra_rows.items():
        table = pq.read_table(table_paths[name])
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return target


def _build_line_rows() -> list[dict]:
    headerless_rows = make_line_rows(
        {"headless.csv": [HEADER, make_csv_line()]}, extract_year=2025
    )[1:]
    return [
        {"line_id": 10**9 + i} | row
        for i, row in enumerate(make_line_rows(_EDGE_CASE_FILES) + headerless_rows)
    ]


def _build_fact_rows(fact: pa.Table) -> list[dict]:
    (base_row,) = fact.slice(0, 1).to_pylist()
    overflow_row = base_row | {
        "id_natureza": 7,
        "valor_total": to_money("9999999999999999.99"),
    }
    return [
        dict.fromkeys(base_row),
        dict.fromkeys(base_row),
        overflow_row,
        overflow_row,
    ]
