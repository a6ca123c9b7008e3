"""Expected source schemas, using each source system's original column names."""

from __future__ import annotations

from pyspark.sql.types import StructType

PAYMENT_COLUMNS = (
    "PaymentID",
    "InvoiceNo",
    "PaidOn",
    "AmountPaid",
    "ISOCurrency",
    "PayerName",
    "RemitText",
)
CREDIT_CHANGE_COLUMNS = (
    "header__change_seq",
    "header__change_oper",
    "header__timestamp",
    "CustomerNo",
    "CreditRating",
    "CreditLimitUSD",
)
SHIPMENT_COLUMNS = (
    "ShipmentNo",
    "InvoiceNo",
    "ShippedOn",
    "WeightKG",
    "CarrierName",
    "DeliveryNote",
)
ACCOUNT_PLAN_COLUMNS = (
    "CustomerNo",
    "accountOwner",
    "Target2025USD",
    "REVIEW_DATE",
    "Remarks",
)

ACCOUNT = """
    Id string, Name string, ParentId string, AnnualRevenue double, Phone string, Fax string,
    Billing_Email__c string, Customer_No__c string, Risk_Tier__c string, IsDeleted boolean,
    SystemModstamp string, attributes struct<type: string, url: string>,
    BillingAddress struct<street: string, city: string, postalCode: string, country: string>
"""
OPPORTUNITY = """
    Id string, AccountId string, Name string, StageName string, Amount double, CloseDate string,
    IsDeleted boolean, SystemModstamp string, attributes struct<type: string, url: string>
"""

TRIAL_BALANCE_ENDPOINT = "/api/v1/reports/TrialBalance"
TRIAL_BALANCE_CELL = """
    EntityCode string, Scenario string, TimePeriod string, AccountCode string, CostCenter string,
    Amount double, ISOCurrency string
"""
BUDGET_ENDPOINT = "/api/v1/reports/Budget"
BUDGET_REPORT = """
    ReportName string, POV struct<EntityCode: string, FiscalYear: bigint>,
    BudgetLines array<struct<AccountCode: string, Amounts: array<double>, CostCenter: string>>
"""


def select_fields(ddl: str, *names: str) -> StructType:
    """Prune a DDL schema to the named fields, so the JSON parser can skip the rest."""
    full_schema = StructType.fromDDL(ddl)
    return StructType([full_schema[name] for name in dict.fromkeys(names)])
