"""Tests for pulling data from web services. The services are mocked, and all tokens and credentials are fake."""

import io
import json
import urllib.request
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from quayside import (
    CrmQueries,
    LibraryDownload,
    ReportCall,
    Service,
    onestream_job,
    salesforce_job,
    sharepoint_job,
)
from quayside.sources.pulls import IncompletePullError
from quayside.sources.services import (
    Client,
    Request,
    Response,
    AuthenticationError,
    send_over_http,
)
from tests.support import to_multiset

HOST = "https://service.example"
SECRETS = {"client_id": "made-up-id", "client_secret": "made-up-secret"}
TOKEN_RESPONSE = Response(200, '{"access_token": "made-up-token"}')


def crm(transport):
    return Service.salesforce(
        HOST, refresh_token="made-up", transport=transport, backoff_seconds=0, **SECRETS
    )


def make_mock_client(*responses):
    """Return a client whose transport returns or raises ``responses`` in order, and a list recording its requests."""
    sent_requests = []

    def transport(request):
        sent_requests.append(request)
        if isinstance(response := responses[len(sent_requests) - 1], Exception):
            raise response
        return response

    return Client(crm(transport)), sent_requests


def three_services(request):
    parsed_url = urlsplit(request.url)
    if request.form:
        return TOKEN_RESPONSE
    if parsed_url.path.endswith("/query"):
        soql = parse_qs(parsed_url.query)["q"][0]
        next_url = "/lost" if "Broken" in soql else "/next"
        total_size = 3 if "Short" in soql else 2
        return Response(
            200,
            json.dumps(
                {
                    "totalSize": total_size,
                    "records": [{"Id": soql}],
                    "nextRecordsUrl": next_url,
                }
            ),
        )
    bodies = {
        "/next": '{"records": [{"Id": "last"}], "done": true}',
        "/report": json.dumps([{"AskedFor": parsed_url.query}]),
        "/sites/site/drive/root:/Plan%20%C3%A9.csv:/content": "\ufeffCustomerNo\nC1",
    }
    return (
        Response(200, bodies[parsed_url.path])
        if parsed_url.path in bodies
        else Response(404, "")
    )


def test_client_retries_server_errors_timeouts_and_truncated_bodies():
    client, _ = make_mock_client(
        TOKEN_RESPONSE,
        Response(503, ""),
        TimeoutError(),
        Response(200, '{"a":'),
        Response(200, '{"a": 1}'),
    )
    result = client.get("/x", expects_json=True)
    assert (result.document, result.attempts, result.error) == ({"a": 1}, 4, None)


def test_client_reuses_token_and_refreshes_on_expiry():
    ok_response = Response(200, "ok")
    client, sent_requests = make_mock_client(
        TOKEN_RESPONSE, ok_response, Response(401, ""), TOKEN_RESPONSE, ok_response
    )
    assert [client.get("/x", expects_json=False).body for _ in range(2)] == ["ok", "ok"]
    assert [request.form is not None for request in sent_requests] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_client_limits_retries_and_does_not_retry_permanent_errors():
    assert (
        make_mock_client(TOKEN_RESPONSE, *[Response(500, "")] * 5)[0]
        .get("/x", True)
        .error
        == "HTTP 500"
    )
    assert (
        make_mock_client(TOKEN_RESPONSE, Response(404, ""))[0].get("/x", True).attempts
        == 1
    )


def test_invalid_credentials_raise_authentication_error():
    with pytest.raises(AuthenticationError, match="HTTP 400"):
        make_mock_client(Response(400, ""))[0].get("/x", True)


def test_link_cannot_leak_token_to_another_host():
    client, sent_requests = make_mock_client()
    assert client.get("@other.example/x", True).error
    assert not sent_requests


def test_pagination_cycle_returns_error():
    client, _ = make_mock_client(
        TOKEN_RESPONSE, Response(200, '{"next": "/b"}'), Response(200, '{"next": "/a"}')
    )
    assert [page.error for page in client.get_pages("/a", True, "next")] == [
        None,
        None,
        "The pages lead back to /a",
    ]


def test_http_errors_become_responses_and_redirects_omit_token(monkeypatch):
    def mock_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        assert not request.headers
        headers = Message()
        headers["Retry-After"] = "7"
        raise HTTPError(
            request.full_url, 429, "busy", headers, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert send_over_http(Request(HOST, 1, "made-up")) == Response(429, "später", 7)


def test_crm_job_fetches_all_pages_of_every_query(spark, out):
    job = salesforce_job(
        CrmQueries(crm(three_services), ["a & b", "c"]), out.table("accounts")
    )
    assert to_multiset(job.run(spark).read_back().select("id")) == to_multiset(
        zip(["a & b", "last", "c", "last"])
    )
    assert "made-up" not in job.source


def test_pull_with_missing_page_writes_nothing(spark, out):
    with pytest.raises(IncompletePullError, match="HTTP 404"):
        salesforce_job(
            CrmQueries(crm(three_services), ["Broken"]), out.table("accounts")
        ).run(spark)
    assert not spark.catalog.tableExists(out.table("accounts"))


def test_pull_with_fewer_records_than_total_size_writes_nothing(spark, out):
    with pytest.raises(
        IncompletePullError, match="'Short' gave 2 records, but its totalSize is 3"
    ):
        salesforce_job(
            CrmQueries(crm(three_services), ["a", "Short"]), out.table("accounts")
        ).run(spark)
    assert not spark.catalog.tableExists(out.table("accounts"))


def test_report_call_sends_query_parameters(spark, out):
    service = Service.onestream(
        HOST, refresh_token="made-up", transport=three_services, **SECRETS
    )
    job = onestream_job(
        ReportCall(service, "/report", {"period": "2025 M1"}),
        "/report",
        out.table("report"),
    )
    assert job.run(spark).read_back().first().asked_for == "period=2025+M1"


def test_library_files_are_downloaded_by_relative_url(spark, out):
    service = Service.sharepoint(
        HOST, "site", "tenant", transport=three_services, **SECRETS
    )
    urls = ["drive/root:/Plan é.csv"]
    load = sharepoint_job(LibraryDownload(service, urls), urls, out.path("plans")).run(
        spark
    )
    assert load.read_back().first().customer_no == "C1"


def test_empty_query_list_is_rejected():
    with pytest.raises(ValueError, match="at least one"):
        CrmQueries(crm(three_services), [])
