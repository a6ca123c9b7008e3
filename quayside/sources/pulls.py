"""Pull data from web services on the executors.

Each request is a row, and rows are partitioned across ``Service.connections`` tasks. Each task yields
responses in small batches, so a pull does not have to fit in memory. A failed call produces a row with
an ``error`` and the last body received. Results are lazy and would call the service on every action,
so write them to storage first; the write commits only one attempt per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions import json_text
from quayside.operators.frames import create_literal_df
from quayside.sources.services import Client, Service
from quayside.workspace import stage

# Public query endpoint of the CRM's REST API.
CRM_QUERY_PATH = "/services/data/v58.0/query?q="
_RESPONSE_COLUMNS = (
    "page_no int, fetched_at timestamp_ntz, attempts int, error string, body string"
)
_BATCH_CHARACTERS = 8_000_000


class IncompletePullError(RuntimeError):
    """Raised when a call fails after all retries, or a query's record count differs from its reported total."""


def pull_crm_pages(queries_df: DataFrame, service: Service) -> DataFrame:
    """Fetch all pages for each row's ``soql``. Pagination is sequential, so split very large queries by range."""
    return _fetch(
        queries_df,
        service,
        crm_query_path(),
        expects_json=True,
        next_page_key="nextRecordsUrl",
    )


def pull_reports(requests_df: DataFrame, service: Service) -> DataFrame:
    """Fetch each row's ``endpoint``, using its ``params`` map as the query string."""
    return _fetch(requests_df, service, report_path(), expects_json=True)


def pull_library_files(files_df: DataFrame, service: Service) -> DataFrame:
    """Download the current content of each row's ``relative_url``."""
    return _fetch(files_df, service, download_path(), expects_json=False)


def crm_query_path() -> Column:
    return F.concat(F.lit(CRM_QUERY_PATH), F.url_encode("soql"))


def report_path() -> Column:
    encoded_params = F.transform(
        F.map_entries("params"),
        lambda pair: F.concat_ws(
            "=", F.url_encode(pair["key"]), F.url_encode(pair["value"])
        ),
    )
    return F.concat_ws(
        "?", "endpoint", F.nullif(F.array_join(encoded_params, "&"), F.lit(""))
    )


def download_path() -> Column:
    encoded = F.url_encode(F.ltrim("relative_url", F.lit("/")))
    for form_encoding, path_encoding in (("+", "%20"), ("%2F", "/"), ("%3A", ":")):
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(path_encoding))
    return F.concat(F.lit("/"), encoded, F.lit(":/content"))


@dataclass(frozen=True)
class CrmQueries:
    """Callable source that fetches a CRM job's ``pages`` at run time."""

    service: Service = field(repr=False)
    soql: Sequence[str]

    def __post_init__(self) -> None:
        _require_requests(self.soql, "soql")

    def __call__(self, spark: SparkSession) -> DataFrame:
        query_rows = (
            {"query_no": query_no, "soql": query}
            for query_no, query in enumerate(self.soql)
        )
        queries_df = create_literal_df(spark, query_rows, "query_no int, soql string")
        pages_df = _materialize_and_validate(pull_crm_pages(queries_df, self.service))
        _validate_record_counts(pages_df)
        return pages_df


@dataclass(frozen=True)
class ReportCall:
    """Callable source that fetches a finance job's ``payloads`` at run time."""

    service: Service = field(repr=False)
    endpoint: str
    params: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, spark: SparkSession) -> DataFrame:
        request = {"endpoint": self.endpoint, "params": list(self.params.items())}
        requests_df = create_literal_df(
            spark, [request], "endpoint string, params map<string, string>"
        )
        return _materialize_and_validate(pull_reports(requests_df, self.service))


@dataclass(frozen=True)
class LibraryDownload:
    """Callable source that downloads a document library job's ``library`` at run time."""

    service: Service = field(repr=False)
    relative_urls: Sequence[str]

    def __post_init__(self) -> None:
        _require_requests(self.relative_urls, "relative_urls")

    def __call__(self, spark: SparkSession) -> DataFrame:
        files_df = create_literal_df(
            spark,
            ({"relative_url": url} for url in self.relative_urls),
            "relative_url string",
        )
        downloads_df = _materialize_and_validate(
            pull_library_files(files_df, self.service)
        )
        return downloads_df.select(
            "relative_url",
            F.lit(1).alias("version_no"),
            F.col("body").alias("file_text"),
        )


def _require_requests(requests: Sequence[str], param_name: str) -> None:
    """Require a non-empty list. An empty pull would succeed, and an overwrite job would then truncate its target."""
    if not requests or isinstance(requests, str):
        raise ValueError(f"{param_name} must be a list with at least one entry")


def _materialize_and_validate(responses_df: DataFrame) -> DataFrame:
    staged = stage(responses_df, failed="error IS NOT NULL")
    if failed_count := staged.matches["failed"]:
        sample_error = staged.rows.select("error").dropna().first().error
        raise IncompletePullError(
            f"{failed_count} of {staged.count} calls failed, for example with {sample_error}"
        )
    return staged.rows


def _validate_record_counts(pages_df: DataFrame) -> None:
    """Check each query's record count against its last ``totalSize``, since successful calls can still omit records."""
    page = json_text.parse_json_strict(
        F.col("body"), "struct<totalSize: bigint, records: array<string>>"
    )
    pages_by_query = pages_df.select(
        "query_no", "soql", "page_no", page.alias("page")
    ).groupBy("query_no", "soql")
    totals_df = pages_by_query.agg(
        F.expr("zeroifnull(sum(array_size(page.records))) AS records"),
        F.expr(
            "max_by(page.totalSize, page_no) FILTER (WHERE page.totalSize IS NOT NULL) AS announced"
        ),
    )
    if mismatch := totals_df.where("records <> announced").first():
        _, soql, actual_count, expected_count = mismatch
        raise IncompletePullError(
            f"{soql!r} gave {actual_count} records, but its totalSize is {expected_count}"
        )


def _fetch(
    requests_df: DataFrame,
    service: Service,
    path: Column,
    expects_json: bool,
    next_page_key: str | None = None,
) -> DataFrame:
    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_pages(
        client: Client, request: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        results = client.get_pages(
            request.pop("_path") or "", expects_json, next_page_key
        )
        for page_no, result in enumerate(results, start=1):
            yield {
                **request,
                "page_no": page_no,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "attempts": result.attempts,
                "error": result.error,
                "body": result.body,
            }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = Client(service)
        buffer = []
        buffered_chars = 0
        for page in (
            page
            for batch in batches
            for row in batch.to_pylist()
            for page in fetch_pages(client, row)
        ):
            buffer.append(page)
            buffered_chars += len(page["body"] or "")
            if buffered_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    partitioned_df = requests_df.withColumn("_path", path).repartition(
        service.connections, "_path"
    )
    return partitioned_df.mapInArrow(fetch_partition, schema)
