"""Tests for ingesting document library files, including files with unusual names."""

import pytest

from quayside import sharepoint_job
from quayside.deliveries.receipts import build_file_receipts
from quayside.sources.library import MissingFilesError
from tests.support import to_multiset, make_df, write_files

FILE_NAMES = [
    "a.csv",
    "_draft.csv",
    ".plan.csv",
    "_old/plan [1] 50%.csv",
    "*",
    "plan.gz",
    "Plän é",
]
FILES = {name: f"\ufeffCustomerNo\n{name}\n" for name in FILE_NAMES} | {"empty.csv": ""}


@pytest.mark.parametrize("asked", [[*FILES, "a.csv"], None])
def test_each_file_is_ingested_once(spark, out, tmp_path, asked):
    load = sharepoint_job(
        write_files(tmp_path, FILES), asked, out.path("plans"), with_origin=True
    ).run(spark)
    assert to_multiset(
        load.read_back().select("relative_url", "customer_no")
    ) == to_multiset(zip(FILE_NAMES, FILE_NAMES, strict=True))
    receipts = build_file_receipts(load, str(tmp_path), list(FILES))
    assert to_multiset(receipts) == to_multiset(
        (name, len(text.encode()), int(bool(text))) for name, text in FILES.items()
    )


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_missing_file_raises_and_leaves_target_unchanged(spark, out, tmp_path, kind):
    versions_df = make_df(
        spark,
        "relative_url string, file_text string, version_no int",
        [(*f, 1) for f in FILES.items()],
    )
    library = write_files(tmp_path, FILES) if kind == "folder" else versions_df
    load = sharepoint_job(library, ["a.csv"], out.path("plans")).run(spark)
    with pytest.raises(MissingFilesError, match="gone.csv"):
        sharepoint_job(library, ["_draft.csv", "gone.csv"], out.path("plans")).run(
            spark
        )
    assert to_multiset(load.read_back().select("customer_no")) == to_multiset(
        [("a.csv",)]
    )
