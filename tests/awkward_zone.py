"""A small landing zone in which nearly every row is an edge case.

All names, addresses and numbers are synthetic, and the malformed payloads are intentional.
"""

from __future__ import annotations

import json
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from quayside import layouts
from tests.support import make_arrow_table

_INVOICE_COLUMNS = """
    InvoiceID bigint, InvoiceNo string, CustomerID bigint, CompanyCode string, InvoiceDate date, DocStatus string,
    ISOCurrency string, NetAmount decimal(18,2), VATAmount decimal(18,2), IsExport boolean, MemoText string
"""
_MAX_AMOUNT = "9999999999999999.99"

Rows = tuple[str, list[tuple]]


def write_edge_case_zone(directory: Path) -> None:
    table_builders = (
        erp_customers,
        erp_invoices,
        invoice_changes,
        crm_pages,
        finance_payloads,
        csv_files,
        schema_files,
        library_files,
        source_columns,
        job_runs,
    )
    for builder in table_builders:
        pq.write_table(
            make_arrow_table(*builder()), directory / f"{builder.__name__}.parquet"
        )


def erp_customers() -> Rows:
    ddl = """
        CustomerID bigint, CustomerNo string, CustomerName string, EMailAddress string, PhoneNo string,
        Address1Line string, CityName string, CountryISO string, SourceSystem string, EraseRequested boolean,
        ModifiedAt timestamp_ntz
    """
    return ddl, [
        (
            1,
            "C1",
            " Élan AG ",
            " Info@Elan.example",
            "+999 123 4567",
            "1 Way",
            "Ur",
            "CH",
            "SHOP",
            True,
            "2025-01-01",
        ),
        (
            2,
            "c2 ",
            "Elan",
            "info@elan.example",
            "n/a",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        (
            3,
            "C2",
            "Bolt",
            "none",
            "123456",
            "",
            "Ur",
            "DE",
            "",
            False,
            "2025-02-01 00:00:00.5",
        ),
        (4, " ", None, "none", "123456", None, None, "de", None, True, None),
        (
            5,
            "9991234567",
            "\U0001f6a2",
            None,
            None,
            None,
            None,
            None,
            None,
            False,
            None,
        ),
        (6, "C6", "\uff21", "", "", None, None, None, None, False, None),
    ]


def erp_invoices() -> Rows:
    return f"{_INVOICE_COLUMNS}, ModifiedAt timestamp_ntz", [
        (
            1,
            "INV-1",
            1,
            "07",
            "2025-01-15",
            "OPEN",
            "EUR",
            "10.00",
            "2.00",
            True,
            "two\nlines",
            "2025-01-20",
        ),
        (
            2,
            " inv-1 ",
            1,
            "7",
            "2025-01-22",
            "paid",
            "EUR",
            "10.00",
            None,
            None,
            None,
            "2025-02-01",
        ),
        (
            3,
            "INV-3",
            99,
            "",
            "2025-02-01",
            "VOID",
            None,
            None,
            None,
            False,
            "",
            "2025-02-14 23:59:59.999999",
        ),
        (4, "INV-4", None, None, None, None, "USD", "-5.50", "0.00", False, " ", None),
        (
            5,
            "INV-5",
            3,
            "a/b=%",
            "2024-12-31",
            "PAID",
            "eur",
            _MAX_AMOUNT,
            _MAX_AMOUNT,
            True,
            "é",
            None,
        ),
        (
            6,
            "INV-6",
            3,
            "07",
            "2024-12-31",
            "PAID ",
            "EUR",
            _MAX_AMOUNT,
            None,
            True,
            None,
            "2025-02-15",
        ),
        (
            7,
            "INV-7",
            3,
            "07",
            "2025-01-01",
            "OPEN",
            "EUR",
            "1.00",
            None,
            False,
            None,
            "2025-02-15",
        ),
    ]


def invoice_changes() -> Rows:
    def make_change(
        seq: int,
        op: str,
        key: int,
        event_ts: str,
        landed_at: str | None = None,
        **overrides: Any,
    ) -> tuple:
        defaults = {
            "customer": 3,
            "company": "07",
            "status": "OPEN",
            "net": "1.00",
            "memo": None,
        }
        customer, company, status, net, memo = {**defaults, **overrides}.values()
        values = (
            f"INV-{key}",
            customer,
            company,
            "2025-01-01",
            status,
            "EUR",
            net,
            None,
            False,
            memo,
        )
        return (f"{seq:035}", op, event_ts, landed_at or event_ts, key, *values)

    header_ddl = "header__change_seq string, header__change_oper string, header__timestamp timestamp_ntz"
    duplicate_change = make_change(
        2, "U", 1, "2025-01-31 23:59:59.9", "2025-02-01 01:00:00.1", customer=1, memo=""
    )
    return f"{header_ddl}, LandedAt timestamp_ntz, {_INVOICE_COLUMNS}", [
        make_change(1, "I", 1, "2025-01-05 10:00:00", customer=1),
        duplicate_change,
        duplicate_change,
        make_change(
            3, "U", 1, "2025-01-04", "2025-01-03", customer=1, net=None, company=None
        ),
        make_change(4, "U", 2, "2025-02-10", "2025-02-10 01:00:00", customer=99),
        make_change(5, "U", 2, "2025-03-01", "2025-03-25", status="late"),
        make_change(6, "D", 2, "2025-03-02"),
        make_change(7, "I", 7, "2025-02-28"),
        make_change(8, "I", 8, "2025-03-09 02:30:00", customer=None),
        make_change(9, "D", 8, "2025-03-09 02:45:00", customer=None),
        make_change(10, "u", 8, "2025-03-30 02:30:00", status="back"),
        make_change(11, "D", 9, "2025-01-10"),
        make_change(12, "I", 9, "2025-01-10", net=_MAX_AMOUNT),
        make_change(13, "I", 9, "2025-01-11", net=_MAX_AMOUNT),
        make_change(14, "d", 9, "2025-04-01", status=None),
        make_change(15, "D", 10, "2025-03-20"),
        make_change(16, "D", 10, "2025-03-20"),
    ]


def crm_pages() -> Rows:
    def make_page(*records: Any, size: Any = None, done: bool = True) -> str:
        return json.dumps(
            {
                "totalSize": len(records) if size is None else size,
                "done": done,
                "records": records,
            }
        )

    def make_record(key: str | None, month_day: str | None, **fields: Any) -> dict:
        timestamp = month_day and f"2025-{month_day}T00:00:00.000+0000"
        return {
            "attributes": {"type": "Any", "url": f"/{key}"},
            "Id": key,
            "SystemModstamp": timestamp,
            **fields,
        }

    first_accounts = [
        make_record(
            "A", "01-01", Name="old", AnnualRevenue=1, Risk_Tier__c=2, Fax=None
        ),
        make_record(
            "A",
            "01-01",
            Name="Elan",
            AnnualRevenue=1.5,
            Customer_No__c=" c1",
            Phone="(999) 1234567",
        ),
        make_record(
            "a",
            None,
            ParentId="A",
            BillingAddress={"city": "Ur", "postalCode": "007"},
            Tags=[],
        ),
        make_record("gone", "02-01", IsDeleted=True),
    ]
    second_accounts = [
        make_record("gone", "01-15", IsDeleted=False),
        make_record(
            "orphan", "03-02", ParentId="gone", Customer_No__c="C404", Risk_Tier__c="B"
        ),
        make_record("x", "03-02", ParentId="y", Billing_Email__c="INFO@elan.example"),
        make_record("y", "03-02", ParentId="x", Customer_No__c=" "),
        make_record("tail", "03-02", ParentId="x", Name='{"looks": "like JSON"}'),
        make_record("self", "03-02", ParentId="self", Customer_No__c="C2"),
        make_record(None, "03-02"),
        None,
        7,
        '{"Id": "text"}',
    ]
    stages = [
        make_record("O", "01-01", StageName="New", AccountId="A"),
        make_record("O", "01-20", StageName="Won", Amount=3),
    ]
    late_records = [
        make_record("O", "01-10", StageName="Won", AccountId="nobody", Amount=2.5),
        make_record("O", "02-01", StageName="won", AccountId=""),
        make_record("O", "02-01", StageName=None),
        make_record("O", None, StageName="Lost"),
    ]
    pages = [
        (1, "Account", 1, "2025-02-02", make_page(*first_accounts)[:-20]),
        (1, "Account", 1, "2025-02-02", make_page(*first_accounts)),
        (2, "Account", 2, "2025-03-03", make_page(*second_accounts)),
        (3, "Account", 1, "2025-01-01", None),
        (3, "Account", 2, "2025-01-01", '[{"errorCode": "LIMIT"}]'),
        (
            3,
            "Account",
            3,
            "2025-01-01",
            make_page(make_record("trailing", "01-01")) + "x",
        ),
        (
            4,
            "Account",
            1,
            "2025-01-01",
            '{"totalSize": 0, "done": true, "records": null}',
        ),
        (5, "Account", 1, "2025-01-01", make_page(size="0")),
        (6, "Account", 1, "2025-01-01", make_page(size=0.5)),
        (7, "Opportunity", 1, "2025-01-21", make_page(*stages, size=6, done=False)),
        (7, "Opportunity", 2, "2025-03-05", make_page(*late_records, size=6)),
        (8, "Opportunity", 1, "2025-01-22", make_page(*stages, done=False)),
    ]
    ddl = "page_id bigint, pull_id bigint, object_name string, page_no int, fetched_at timestamp_ntz, body string"
    return ddl, [(page_id, *row) for page_id, row in enumerate(pages)]


def finance_payloads() -> Rows:
    def make_balance(entity: str | None, account: str, amount: float | None) -> dict:
        return {
            "EntityCode": entity,
            "Scenario": "Actual",
            "AccountCode": account,
            "Amount": amount,
        }

    lines = [
        {"AccountCode": "01", "Amounts": [1, None, 2.5]},
        None,
        {"Amounts": []},
        {"Amounts": [4]},
    ]
    budget = json.dumps(
        {"ReportName": "Plan", "POV": {"FiscalYear": 2026}, "BudgetLines": lines}
    )
    balances = [
        (
            "2025-02-01",
            json.dumps(
                [make_balance("E1", "007", 1), make_balance("E1", "007", 1), 3, None],
                indent=2,
            ),
        ),
        (
            "2025-01-01",
            json.dumps(
                [
                    make_balance("E1", "007", 9.5),
                    make_balance("E1", "8", 1),
                    make_balance(None, "9", None),
                ]
            ),
        ),
        ("2025-01-01", json.dumps(make_balance(None, "10", 1e3))),
        ("2025-03-01", json.dumps([make_balance("E1", "cut", 1)])[:-1]),
        *(
            ("2025-03-01", body)
            for body in (
                None,
                " \n",
                "[ ]",
                "[1]",
                "[[{}]]",
                "null",
                '"{}"',
                "<html>",
                "{} {}",
            )
        ),
    ]
    budgets = [
        budget,
        budget,
        f"[{budget}]",
        budget[:-1],
        "{}",
        '{"POV": null, "BudgetLines": []}',
    ]
    payloads = [
        *((layouts.TRIAL_BALANCE_ENDPOINT, *row) for row in balances),
        *((layouts.BUDGET_ENDPOINT, "2025-01-01", body) for body in budgets),
    ]
    ddl = "payload_id bigint, endpoint string, fetched_at timestamp_ntz, body string"
    return ddl, [(payload_id, *row) for payload_id, row in enumerate(payloads)]


def csv_files() -> Rows:
    payment_header = ",".join(layouts.PAYMENT_COLUMNS)
    credit_header = ",".join(layouts.CREDIT_CHANGE_COLUMNS)
    valid_csv = f'{payment_header}\n1,inv-1 ,2025-01-02,5,EUR,"Bolt, Inc.",""\n01,INV-1,2025-01-02,7.0,EUR,,'
    malformed_lines = [
        "2,INV-3,2025-02-30,1.00,,,",
        "3,INV-4,2025-01-02,-5.5,,,,surplus",
        "4,INV-4",
        ",INV-4,2025-1-2,1,,,",
        " 5,INV-7,2025-01-02,1.005,,,",
        "1234567890123456789,INV-7,2025-01-02,2,,,",
        payment_header,
    ]
    credit_lines = [
        "2,U,2025-01-05 10:00:00,C1,B,1",
        "10,U,2025-01-05 10:00:00,C1,A,1",
        "3,D,2025-01-20 00:00:00,C1,A,1",
        "4,,2025-01-10 00:00:00,C2",
        ",U,2025-01-11 00:00:00,C2,X,1",
        "5,U,2025-02-30 00:00:00,C2,X,1",
        "6,U,2025-03-30 02:30:00,C2,AA,1",
    ]
    shipments = 'S1;INV-1;31.01.2025;1,5;"A; B";"say ""hi""\n\nbye"\r\n\r\nS2;;31.02.2025;-1\nS3;;1.1.2025;1.5;;;more'
    files = [
        ("payments/b", "2025-01-02", valid_csv),
        ("payments/a", "2025-01-02", valid_csv),
        ("payments/again", "2025-03-02", valid_csv),
        (
            "payments/faulty",
            "2025-02-02",
            f"\ufeff \r\n{payment_header}\r\n  \r" + "\r".join(malformed_lines) + "\n",
        ),
        (
            "payments/drifted",
            "2025-03-03",
            "AMOUNTPAID,paymentid,,BankRef,PaymentID,PaidOn\n3,1,x,B7,9,2025-03-03\n",
        ),
        (
            "payments/reordered",
            "2025-03-03",
            ",".join(reversed(layouts.PAYMENT_COLUMNS)),
        ),
        ("payments/empty", "2025-01-01", ""),
        ("credit_changes/empty", "2025-01-01", ""),
        (
            "credit_changes/a",
            "2025-01-01",
            "\n".join([credit_header, *credit_lines, credit_lines[0]]),
        ),
        (
            "shipments/a",
            "2025-01-01",
            "\ufeff" + ";".join(layouts.SHIPMENT_COLUMNS) + f"\n{shipments}",
        ),
    ]
    ddl = "file_path string, folder string, modified_at timestamp_ntz, file_text string"
    return ddl, [(path, path.split("/")[0], *rest) for path, *rest in files]


def schema_files() -> Rows:
    payment_types = (
        "bigint",
        "string",
        "date",
        "decimal",
        "string",
        "string",
        "string",
    )
    payment_columns = enumerate(
        zip(layouts.PAYMENT_COLUMNS, payment_types, strict=True), start=1
    )
    return (
        "folder string, column_no int, source_name string, declared_type string, is_required boolean",
        [
            *(
                ("payments", column_no, name, data_type, column_no <= 4)
                for column_no, (name, data_type) in payment_columns
            ),
            ("credit_changes", 1, "header__change_seq", "unheard of", True),
            ("credit_changes", 3, "header__timestamp", "timestamp", True),
            ("never_delivered", 1, "Anything", "bigint", True),
        ],
    )


def library_files() -> Rows:
    header = ",".join(layouts.ACCOUNT_PLAN_COLUMNS)
    return (
        "relative_url string, version_no int, modified_at timestamp_ntz, file_text string",
        [
            (
                "/plan é.csv",
                2,
                "2025-01-03",
                f'{header}\nC1,Kim,1k,,\nC1,Kim,1k,,\n"C2",,,,"a, b"',
            ),
            (
                "/plan é.csv",
                5,
                "2025-01-02",
                f'{header}\r\nC2,,,"","a, b"\r\nC1,Kim,1k\r\nC1,Kim,1k,,,extra',
            ),
            (
                "/plan é.csv",
                10,
                "2025-01-01",
                f"{header}\n c1,Kim,1k,,\nC1,Kim,1k,,\n,,,,\nTotal,,2k\n  ,x",
            ),
            ("/cleared.csv", 1, "2025-01-01", f"{header}\nC9,,,,"),
            ("/cleared.csv", 2, "2025-01-02", ""),
        ],
    )


def source_columns() -> Rows:
    crawls = {
        ("a", "2025-01-01"): [
            ("Id", "int"),
            ("aBc", None),
            ("Full Name", "text"),
            ("Id", "text"),
            ("Old", None),
        ],
        ("a", "2025-02-01"): [(None, None)],
        ("a", "2025-03-01"): [
            ("Id", None),
            ("abc", None),
            ("aBc", None),
            ("GroupCode", "x"),
            ("group_code", "x"),
        ],
        ("b", "2025-01-01"): [
            ("ID", "int"),
            ("a.b.c", None),
            ("GROUP CODE", None),
            ("nomÉlu", None),
        ],
        ("b", "2025-03-02"): [
            ("ID", None),
            ("GROUP CODE", None),
            ("a.b.c", None),
            ("", None),
            ("", None),
        ],
        ("c", "2025-01-01"): [
            ("id", None),
            ("abc", None),
            ("groupcode", None),
            ("Bank_Fee__c", None),
        ],
    }
    ddl = """
        dataset string, source_system string, crawled_at timestamp_ntz, column_no int, source_name string,
        source_type string, sample_values array<string>, steward_tag string
    """
    samples = (None, [], [None, ""], ["kim@mail.example"])
    tags = (None, "none", "none", "email")
    return ddl, [
        (
            dataset,
            "csv",
            crawled_at,
            column_no,
            name,
            data_type,
            samples[column_no % 4],
            tags[column_no % 4],
        )
        for (dataset, crawled_at), columns in crawls.items()
        for column_no, (name, data_type) in enumerate(columns, start=1)
    ]


def job_runs() -> Rows:
    row_counts = [10, 10, 10, 10, 10, 5, 20, 21, 4, 2**63 - 1]
    runs = [
        *(
            ("SUCCEEDED", ["src"], "a", f"01-{10 + n}", f"01-{11 + n}", count)
            for n, count in enumerate(row_counts)
        ),
        ("FAILED", ["never"], "a", "01-10 12:00:00", "01-13", None),
        ("TIMEOUT", None, "a", "01-21", "01-21", 0),
        ("SUCCEEDED", ["a", "a", None, "b", "c"], "b", "03-24", "03-25", None),
        ("SUCCEEDED", ["b"], "c", "03-02", "03-01", 1),
        ("SUCCEEDED", ["c", "src"], "D", "03-01", None, 1),
        ("SUCCEEDED", [], "d", "03-01", "03-03", 1),
        ("STOPPED", ["d"], "d", "03-01", "03-03", 1),
        ("FAILED", ["D"], "e", "03-01", None, None),
        ("SUCCEEDED", ["D"], None, "03-01", "03-02", 1),
    ]
    ddl = """
        run_id bigint, job_name string, trigger_ts timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz,
        run_state string, input_datasets array<string>, target_dataset string, write_mode string, workers int,
        input_bytes bigint, rows_written bigint, error_message string
    """
    settings = [("overwrite", 2, 10**6), ("append", 0, -1), (None, None, None)]

    def make_run(
        run_id: int,
        state: str,
        inputs: list | None,
        target: str,
        start: str,
        end: str,
        n_rows: int,
    ) -> tuple:
        timestamps = (f"2025-{start}", f"2025-{start}", end and f"2025-{end}")
        return (
            run_id,
            "transform",
            *timestamps,
            state,
            inputs,
            target,
            *settings[run_id % 3],
            n_rows,
            None,
        )

    return ddl, [make_run(run_id, *row) for run_id, row in enumerate(runs)]
