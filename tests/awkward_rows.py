"""Valid edge-case rows to add to the source tables. All of the data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EARLY = datetime(2024, 1, 5, 1, 2, 3, 456)
LATE = datetime(2024, 4, 20)
EDGE_CASE_FILE_NAMES = ["_hidden", ".dotted", "a b/c:d%2F+é.txt", "007", "7", ""]
CUSTOMER_HEADER = "cus_id,cus_first_name,cus_last_name,cus_zip"
CONTACT_HEADER = "id,firstname,lastname,email,address,operation,operation_date"


def _make_file_rows(lines: list[str], **extra_fields: str) -> list[dict]:
    """Repeat the lines for each edge-case file name, interleaved and with sparse line IDs."""
    line_file_pairs = [
        *product(lines, EDGE_CASE_FILE_NAMES),
        (" \t", "only blank"),
        (lines[1], "only a header"),
    ]
    return [
        {"line_id": line_id, "file_name": file_name, "line": line, **extra_fields}
        | {"landed_at": LATE if len(file_name) % 2 else EARLY}
        for line_id, (line, file_name) in zip(count(10**9, 9_000), line_file_pairs)
    ]


def _make_change(
    change_id: int, key: str | None, operation: str, operation_date: str, **values
) -> dict:
    change = {
        "change_id": change_id,
        "id": key,
        "operation": operation,
        "operation_date": operation_date,
    }
    return change | {"landed_at": EARLY} | values


def _make_contact(key: object, operation: str = "UPDATE", **values) -> str:
    operation_date = "03-10-2024 02:30:00"
    return json.dumps(
        {"id": key, "operation": operation, "operation_date": operation_date, **values}
    )


def _make_invoice(
    revision: int, export_date: date, status: str | None, **values
) -> dict:
    key = {"invoice_no": -1, "store_code": "007", "revision": revision}
    return key | {
        "export_date": export_date,
        "updated_at": EARLY,
        "status": status,
        **values,
    }


def _make_messages(topic: str) -> list[dict]:
    payloads = [
        None,
        "",
        "null",
        " {} ",
        '{"cus_id": "1", "operation": "DELETE"}',
        _make_contact(5),
    ]
    payloads.append(
        '{"cus_id": -4, "cus_zip": 7, "CUS_ZIP": "x", "operation": "UPDATE"}'
    )
    return [
        {"topic": topic, "partition_no": 99, "offset_no": offset, "enqueued_at": LATE}
        | {"msg_value": payload}
        for offset, payload in zip([-65, -1, 0, 63, 64, 2**40, 2**62], payloads)
    ] * 2


def _make_flow(source_path: str, raw_path: str, intg_path: str, **extra_fields) -> dict:
    paths = {"raw_table_path_prod": raw_path, "intg_table_path_prod": intg_path}
    details = {"source_details": {"source_path_prod": source_path}}
    return (
        {"data_flow_id": source_path, "source_format": "Json"}
        | details
        | paths
        | extra_fields
    )


CONTROL_FILES = [
    [],
    [{}, 1],
    [{}, {}],
    _make_flow(
        "a",
        "b",
        "c/",
        raw_reader_options={"b": False, "B": 1.5, "a": None, "quote": '"'},
    ),
    [
        _make_flow("c/", "c", "b", raw_cdc_apply_changes='say "yes"'),
        _make_flow("d", "d", ""),
    ],
]

EDGE_CASE_ROWS = {
    "customer_csv": _make_file_rows(
        [
            "",
            CUSTOMER_HEADER,
            CUSTOMER_HEADER,
            '+5,"a, \\"b\\"","", 007',
            ",,,",
            "#1,a",
            "\t",
        ]
        + [
            "9223372036854775808,a,b,c",
            "-9223372036854775808,a,b,c",
            "6,a,b,c,",
            " 7,a,b,c",
        ]
    ),
    "legacy_csv": _make_file_rows(
        ["", '1|"a| \\N\t|\\n', "# note", " # kept", "|||||", "\\N", "\t"]
    ),
    "partner_csv": _make_file_rows(
        [" ", "CUS_ID,,cus_id,a.b c,file_name,Visits", "1,2,3,4,5,1e3,7", "x", ",,,,,"],
        folder="new/partner",
    ),
    "sales_json": _make_file_rows(
        [
            "",
            "{}",
            "null",
            '"text"',
            "{} and more",
            _make_contact(7, ID=1),
            _make_contact("7", "DELETE"),
        ]
        + [
            _make_contact(
                True, amount="1", points=2**63, device="x", opt_in=1, **{"a.b": None}
            )
        ]
    ),
    "sales_csv": [
        {"file_id": -index, "file_name": "same", "landed_at": LATE, "content": content}
        for index, content in enumerate(
            [
                "",
                CONTACT_HEADER,
                f'{CONTACT_HEADER}\r\n\r\na,"b\r\n""c""\\",""\nd,,,,,,,surplus',
            ],
            start=1,
        )
    ],
    "sales_changes": [
        _make_change(-1, "", "INSERT", "02-29-2024 00:00:00", firstname=""),
        _make_change(
            -2, "tied", "DELETE", "03-10-2024 02:30:00", email="gone@example.com"
        ),
        _make_change(-3, "tied", "UPDATE", "03-10-2024 02:30:00", landed_at=LATE),
        _make_change(-4, "tied", "UPDATE", "12-31-9999 23:59:59", lastname="😀"),
        _make_change(-5, "tied", "UPDATE", "01-01-1000 00:00:00", firstname="ancient"),
        _make_change(-6, "tied", "UPDATE ", "03-10-2024 02:30:00\n"),
    ]
    * 2,
    "customer_extracts": [
        {
            "row_id": -index,
            "extract_date": date(2024, 2, 29),
            "cus_id": -4,
            "cus_zip": zip_code,
        }
        for index, zip_code in enumerate([None, "", None], start=1)
    ],
    "invoice_exports": [
        _make_invoice(
            3, EARLY.date(), " a/b=c% ", currency="", total=Decimal("999999999999.99")
        ),
        _make_invoice(2, LATE.date(), "VOID", invoice_date=date(2024, 3, 7), cus_id=-9),
        _make_invoice(1, date(2024, 3, 1), None, ship_to={}, invoice_lines=[None, {}]),
    ],
    "topic_messages": [
        *_make_messages("crm.customers"),
        *_make_messages("shop.sales"),
        *_make_messages("Shop.Sales"),
    ],
    "control_files": [
        {"file_id": -index, "file_name": "flows.json", "content": json.dumps(content)}
        for index, content in enumerate(CONTROL_FILES, start=1)
    ],
}


def copy_with_edge_cases(source_dir: str, output_dir: Path) -> str:
    """Copy a directory of tables, adding the edge-case rows, and return the output path."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        edge_cases = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(path.stem, []), table.schema
        )
        pq.write_table(pa.concat_tables([edge_cases, table]), output_dir / path.name)
    return str(output_dir)
