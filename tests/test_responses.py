"""Tests for jobs that process CRM pages and finance data, using hand-computed expected results.

The responses are synthetic, and some are intentionally malformed.
"""

from quayside.crm.pulls import discover_fields, check_pull_completeness
from quayside.finance.budgets import flatten_budgets
from quayside.finance.payloads import triage_payloads
from quayside.finance.payments import get_latest_valid_payments, reconcile_invoices
from quayside.layouts import BUDGET_REPORT
from quayside.sources.json_documents import read_json_objects
from tests.support import assert_rows, make_df

PAGES_SCHEMA = "object_name string, fetched_at timestamp_ntz, body string"


def test_pull_is_complete_when_page_and_record_counts_reconcile(spark):
    first_page = '{"totalSize": 2, "done": false, "records": [{}]}'
    last_page = '{"totalSize": 2, "done": true, "records": [{}]}'
    pulls = {
        1: [(1, first_page), (2, last_page[:-1]), (2, last_page)],
        2: [(1, first_page), (3, last_page)],
        3: [(1, last_page)],
        4: [(1, None)],
        5: [(1, '{"totalSize": 0, "records": "none", "done": true}')],
    }
    pages = [
        (pull_id, *page) for pull_id, pull_pages in pulls.items() for page in pull_pages
    ]
    schema = "page_id long, pull_id long, page_no int, body string"
    pages_df = make_df(spark, schema, [(n, *page) for n, page in enumerate(pages)])
    assert_rows(
        check_pull_completeness(pages_df),
        "pull_id long, fetched_pages long, kept_pages long, record_count long, total_size long, is_complete boolean",
        [
            (1, 3, 2, 2, 2, True),
            (2, 2, 2, 2, 2, False),
            (3, 1, 1, 1, 2, False),
            (4, 1, 0, 0, None, False),
            (5, 1, 1, 0, 0, True),
        ],
    )


def test_inferred_field_type_is_compatible_with_all_values(spark):
    pages = [
        (
            "Account",
            "2025-01-01",
            '{"records": [{"Sum": 1, "Code": "7", "Fax": null}]}',
        ),
        (
            "Account",
            "2025-02-01",
            '{"records": [{"Sum": 1.5, "Code": 7, "Place": {}}, {"Sum": null}]}',
        ),
    ]
    assert_rows(
        discover_fields(make_df(spark, PAGES_SCHEMA, pages)).drop("object_name"),
        "field_name string, data_type string, present_count long, null_count long, first_seen_at timestamp_ntz",
        [
            ("Sum", "double", 3, 1, "2025-01-01"),
            ("Code", "string", 2, 0, "2025-01-01"),
            ("Fax", "string", 1, 1, "2025-01-01"),
            ("Place", "struct", 1, 0, "2025-02-01"),
        ],
    )


def test_invalid_responses_are_quarantined_with_raw_body(spark, out):
    valid_cases = [
        ("{}", "object", 1),
        ("[]", "empty_array", 0),
        ("[{}, {}]", "object_array", 2),
    ]
    invalid_cases = [
        (None, "missing", 0),
        ("[{}, 1]", "other_array", 1),
        ("null", "scalar", 0),
        ("<html>", "corrupt", 0),
    ]
    cases = list(enumerate(valid_cases + invalid_cases))
    triage_df = triage_payloads(
        make_df(spark, "id int, body string", [(n, case[0]) for n, case in cases]),
        out.root,
    )
    triage_schema = "shape string, row_count bigint, quarantined boolean"
    assert_rows(
        triage_df,
        f"id int, {triage_schema}",
        [(n, *case[1:], case in invalid_cases) for n, case in cases],
    )
    quarantine_df = spark.read.parquet(out.root).drop("id")
    assert_rows(
        quarantine_df,
        f"body string, {triage_schema}",
        [(*case, True) for case in invalid_cases],
    )


def test_flatten_budgets_returns_one_row_per_line_and_month(spark):
    report_json = """{"POV": {"EntityCode": "07", "FiscalYear": 2025},
                 "BudgetLines": [{"Amounts": []}, {"AccountCode": "4000", "Amounts": [1, null]}]}"""
    payloads = make_df(spark, "payload_id long, body string", [(1, report_json)])
    reports = read_json_objects(spark, payloads, BUDGET_REPORT, ["payload_id"])
    assert_rows(
        flatten_budgets(reports),
        "payload_id long, line_no int, month_no int, entity_code string, fiscal_year int, account_code string, "
        "cost_center string, amount double",
        [
            (1, 2, 1, "07", 2025, "4000", None, 1.0),
            (1, 2, 2, "07", 2025, "4000", None, None),
        ],
    )


def test_invoice_reconciliation_uses_latest_valid_record_per_payment(spark):
    deliveries = [
        (
            "b",
            "2025-01-01",
            "PaymentID,InvoiceNo,AmountPaid\n1,A,1\n2,B,5\n3,C,5\n4,C,6",
        ),
        ("a", "2025-01-02", "AMOUNTPAID,PAYMENTID,INVOICENO\n12,1, a \nten,2,B"),
    ]
    files = make_df(
        spark,
        "file_path string, modified_at timestamp_ntz, file_text string",
        deliveries,
    )
    payments = get_latest_valid_payments(files)
    invoices = make_df(
        spark,
        "invoice_id long, invoice_no string, net_amount decimal(18,2), vat_amount decimal(18,2)",
        [
            (1, "A", "10", "2"),
            (2, "B", "10", None),
            (3, "C", "10", None),
            (4, "D", None, None),
        ],
    )
    assert_rows(
        reconcile_invoices(invoices, payments),
        "invoice_id long, gross_amount decimal(38,2), payment_count long, paid_total decimal(38,2), settlement string",
        [
            (1, "12", 1, "12", "settled"),
            (2, "10", 1, "5", "underpaid"),
            (3, "10", 2, "11", "overpaid"),
            (4, "0", 0, "0", "unpaid"),
        ],
    )
