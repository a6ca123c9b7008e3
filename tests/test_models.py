"""Tests for the ML models, evaluated on held-out data. All people and companies are fictional."""

import math
import random
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from quayside.catalog.queries import column_tag_classifier
from quayside.catalog.tags import TagModel
from quayside.customers.matcher import (
    Matcher,
    _prepare_match_inputs,
    _comparison_features,
    complete_candidates,
    find_candidates,
    get_manual_links,
)
from quayside.customers.queries import account_customer_matcher
from quayside.expected_sql import expected_sql
from quayside.lineage.durations import DurationModel
from quayside.lineage.queries import run_duration_model
from quayside.operators.linear import LinearModel
from quayside.workspace import Stage
from tests.support import to_multiset, make_df, run_sql

CRAWLED_COLUMNS_SCHEMA = "source_name string, source_type string, sample_values array<string>, steward_tag string"
CUSTOMERS_SCHEMA = """
    customer_id int, customer_no string, customer_name string, e_mail_address string, phone_no string,
    address1_line string, city_name string, country_iso string
"""
ACCOUNTS_SCHEMA = """
    id string, name string, billing__email__c string, phone string,
    billing_address struct<street: string, city: string, country: string>, customer__no__c string
"""


def test_tag_model_predicts_from_column_names_or_sample_values(spark):
    train_rows = [
        *(
            (f"ContactEmail{n}", "text", [f"user{n}@mail.example"], "email")
            for n in range(20)
        ),
        *(
            (f"mobile_no_{n}", "text", [f"+999 555 01{n:02}"], "phone")
            for n in range(20)
        ),
        *((f"Amount{n}", "decimal", [f"{n}.50"], "none") for n in range(30)),
        *((name, None, None, "none") for name in (None, "", "Col1")),
        ("Unreviewed", "text", None, None),
    ]
    test_rows = [
        ("X7", None, [None, "kim3@other.example"], "email"),
        ("MobileNo", "text", [], "phone"),
        (None, None, None, "none"),
    ]
    predictions = (
        TagModel.fit(make_df(spark, CRAWLED_COLUMNS_SCHEMA, train_rows))
        .predict(make_df(spark, CRAWLED_COLUMNS_SCHEMA, test_rows))
        .collect()
    )
    assert to_multiset(
        (row.source_name, row.predicted_tag) for row in predictions
    ) == to_multiset((row[0], row[-1]) for row in test_rows)


@pytest.mark.parametrize("tag", [None, "email"])
def test_tag_model_handles_single_class_or_unlabelled_data(spark, tag):
    columns_df = make_df(spark, CRAWLED_COLUMNS_SCHEMA, [("a", None, None, tag)])
    assert TagModel.fit(columns_df).predict(columns_df).first().predicted_tag == tag


def test_tag_model_halves_majority_class_baseline_error(spark, sample_zone):
    sql = "SELECT *, crawled_at < '2025-03-01' AS is_past FROM source_columns WHERE steward_tag IS NOT NULL"
    tagged_rows = run_sql(sample_zone, sql).to_pylist()
    [(majority_tag, _)] = Counter(
        row["steward_tag"] for row in tagged_rows if row["is_past"]
    ).most_common(1)
    held_out = {
        (r["dataset"], r["crawled_at"], r["column_no"]): r["steward_tag"]
        for r in tagged_rows
        if not r["is_past"]
    }
    predictions = {
        row[:3]: row.predicted_tag
        for row in column_tag_classifier(spark, sample_zone).collect()
    }
    error_count = sum(predictions[column] != tag for column, tag in held_out.items())
    assert 2 * error_count <= sum(tag != majority_tag for tag in held_out.values())


def test_duration_model_predicts_from_bytes_per_worker(spark):
    def compute_duration_seconds(input_bytes, workers):
        return 30 + input_bytes / workers / 10_000

    def make_runs_df(settings):
        df = make_df(
            spark,
            "input_bytes bigint, workers int, job_name string, target_dataset string",
            settings,
        )
        return df.withColumn("write_mode", F.lit("append"))

    rng = random.Random(6)
    settings = [
        (int(10 ** rng.uniform(3, 9)), rng.choice([1, 2, 8]), "load", "t")
        for _ in range(400)
    ]
    start = F.lit("2025-01-01").cast("timestamp_ntz")
    end = start + F.make_dt_interval(
        secs=compute_duration_seconds(F.col("input_bytes"), F.col("workers"))
    )
    history_df = make_runs_df(settings[50:]).withColumns(
        {"started_at": start, "finished_at": end}
    )
    model = DurationModel.fit(history_df.withColumn("run_state", F.lit("SUCCEEDED")))

    for run in model.predict(make_runs_df(settings[:50])).collect():
        assert run.predicted_seconds == pytest.approx(
            compute_duration_seconds(run.input_bytes, run.workers), rel=0.2
        )
    edge_cases = [
        (None, None, None, None),
        (-5, 0, "new", "new"),
        (2**62, -1, "load", "t"),
    ]
    assert [
        1 <= run.predicted_seconds < math.inf
        for run in model.predict(make_runs_df(edge_cases)).collect()
    ] == [True] * 3
    untrained_model = DurationModel.fit(
        history_df.withColumn("run_state", F.lit("FAILED"))
    )
    assert (
        untrained_model.predict(make_runs_df(edge_cases)).first().predicted_seconds
        is None
    )


def test_duration_model_fits_many_distinct_jobs(spark):
    runs_df = spark.range(3000).selectExpr(
        "'job ' || id % 30 AS job_name",
        "'shared' AS target_dataset",
        "'append' AS write_mode",
        "2 AS workers",
        "bigint(pow(10, 3 + id % 7)) AS input_bytes",
        "'SUCCEEDED' AS run_state",
        "10 * pow(1.2, id % 30) AS seconds",
        "TIMESTAMP_NTZ '2025-01-01' AS started_at",
        "started_at + make_dt_interval(0, 0, 0, seconds) AS finished_at",
    )
    predictions = (
        DurationModel.fit(runs_df)
        .predict(runs_df)
        .select("seconds", "predicted_seconds")
        .distinct()
        .collect()
    )
    assert [run.predicted_seconds for run in predictions] == pytest.approx(
        [run.seconds for run in predictions], rel=0.05
    )


def test_duration_model_halves_median_baseline_error(spark, sample_zone):
    sql = """
        SELECT run_id, epoch(finished_at - started_at) AS seconds, finished_at < '2025-03-01' AS is_past
        FROM job_runs WHERE run_state = 'SUCCEEDED' AND seconds >= 1
    """
    valid_runs = run_sql(sample_zone, sql).to_pylist()
    median_seconds = median(run["seconds"] for run in valid_runs if run["is_past"])
    predictions = dict(run_duration_model(spark, sample_zone).collect())
    held_out = [
        (predictions[run["run_id"]], run["seconds"])
        for run in valid_runs
        if run["run_id"] in predictions
    ]
    mean_abs_log_error = fmean(
        abs(math.log(predicted / actual)) for predicted, actual in held_out
    )
    assert 2 * mean_abs_log_error <= fmean(
        abs(math.log(median_seconds / actual)) for _, actual in held_out
    )


def test_matcher_handles_typos_and_shared_email(spark):
    rng = random.Random(7)

    def make_random_word():
        return "".join(rng.choices("bcdfghklmnprst", k=7))

    companies = [
        (
            n,
            f"{make_random_word()} {make_random_word()}",
            f"{n} {make_random_word()} Way",
        )
        for n in range(90)
    ]
    customers = make_df(
        spark,
        CUSTOMERS_SCHEMA,
        [
            (n, f"C{n}", f"{name} Ltd.", "all@group.example", None, street, "Ur", "CH")
            for n, name, street in companies
        ],
    )
    misspelled_rows = [
        (
            str(n),
            name[1:].upper(),
            "all@group.example",
            None,
            (street if n % 2 else None, "Ur", None),
            f" c{n}",
        )
        for n, name, street in companies
    ]
    accounts = make_df(
        spark,
        ACCOUNTS_SCHEMA,
        [
            *misspelled_rows,
            ("blank", None, None, None, None, None),
            ("stranger", "Zyx", "all@group.example", None, None, None),
        ],
    )
    candidates = find_candidates(accounts.drop("customer__no__c"), customers)
    matcher = Matcher.fit(
        candidates,
        get_manual_links(accounts.where("try_cast(id AS int) < 60"), customers),
    )
    assert dict(matcher.propose(candidates).collect()) == {
        str(n): f"C{n}" for n in range(90)
    }


def test_matcher_handles_duplicate_customers(spark):
    companies = [("Twin", "CH"), ("Twin", "CH"), ("Branch", "CH"), ("Branch", "NO")]
    companies += [("Chain", f"X{n}") for n in range(20)]
    customer_rows = [
        (n, f"C{n}", name, f"all@{name}.example", None, None, "Ur", country)
        for n, (name, country) in enumerate(companies)
    ]
    account_attributes = [("Twin", "CH"), ("Branch", "NO"), ("Chain", "X7")]
    accounts = make_df(
        spark,
        ACCOUNTS_SCHEMA,
        [
            (n, n, f"all@{n}.example", None, (None, "Ur", country), None)
            for n, country in account_attributes
        ],
    )
    candidates = find_candidates(
        accounts, make_df(spark, CUSTOMERS_SCHEMA, customer_rows)
    )
    matcher = Matcher.fit(candidates, make_df(spark, "id string, linked_no string", []))
    assert dict(matcher.propose(candidates).collect()) == {
        "Twin": "C0",
        "Branch": "C3",
        "Chain": "C11",
    }


def test_matcher_resolves_misspelled_names_within_same_city(spark):
    names = [
        "Aldermoor",
        "Brightwick",
        "Caskerton",
        "Dunhollow",
        "Elmsgarth",
        "Foxenby",
        "Gullhaven",
        "Harrowdene",
    ]
    customer_rows = [
        (n, f"C{n}", f"{name} Woodworks", None, None, None, "Ur", "CH")
        for n, name in enumerate(names)
    ]
    expected_matches = {
        "Dunholow": "C3",
        "Elmsgrath": "C4",
        "Voxenby": "C5",
        "Gullhavenn": "C6",
        "Arowdene": "C7",
    }
    account_rows = [
        (name, f"{name} Woodworks", None, None, (None, "Ur", "CH"), None)
        for name in expected_matches
    ]
    candidates = find_candidates(
        make_df(spark, ACCOUNTS_SCHEMA, account_rows),
        make_df(spark, CUSTOMERS_SCHEMA, customer_rows),
    )
    matcher = Matcher.fit(
        candidates,
        make_df(
            spark, "id string, linked_no string", list(expected_matches.items())[:2]
        ),
    )
    assert dict(matcher.propose(candidates).collect()) == expected_matches


@pytest.mark.parametrize("city_weight", [1.0, -1.0])
def test_proposals_match_cross_join_baseline(spark, city_weight):
    rng = random.Random(3)

    def make_random_company():
        name, street = (
            "".join(rng.choices("klmn", k=rng.randint(6, 20))) for _ in range(2)
        )
        email = f"{rng.choice('ab')}@{int(40 ** rng.random())}.example"
        attributes = (
            name,
            email,
            f"555000{rng.randrange(30)}",
            street,
            rng.choice(["Ur", "Kish"]),
            "CH",
        )
        return [value if rng.random() < 0.7 else None for value in attributes]

    customers = make_df(
        spark,
        CUSTOMERS_SCHEMA,
        [(n, f"C{n}", *make_random_company()) for n in range(150)],
    )
    account_attributes = [make_random_company() for _ in range(150)]
    accounts = make_df(
        spark,
        ACCOUNTS_SCHEMA,
        [
            (str(n), *attrs[:3], tuple(attrs[3:]), None)
            for n, attrs in enumerate(account_attributes)
        ],
    )
    matcher = Matcher(
        LinearModel(
            "evidence",
            2.0,
            [1.0, 1.0, 0.5, 0.5, city_weight, 0.5, 0.2, 0.5, 4.0, 3.0, 0.5],
        )
    )
    candidates = find_candidates(accounts, customers)

    prepared_accounts, customer_groups = _prepare_match_inputs(accounts, customers)
    all_pairs = prepared_accounts.crossJoin(
        customer_groups.withColumnRenamed("traits", "theirs")
    )
    non_candidates = all_pairs.join(candidates, ["id", "customer_no"], "anti")
    assert non_candidates.where("levenshtein(traits.name, theirs.name) <= 2").isEmpty()
    assert non_candidates.where(
        "levenshtein(traits.street, theirs.street) <= 2"
    ).isEmpty()
    non_candidate_features = non_candidates.select(
        "id",
        "customer_no",
        _comparison_features(F.col("traits"), F.col("theirs"), F.lit(0.0)),
    )
    expected = to_multiset(matcher.propose(candidates.union(non_candidate_features)))
    assert to_multiset(matcher.propose(candidates)) != expected
    assert (
        to_multiset(
            matcher.propose(
                complete_candidates(accounts, customers, candidates, matcher)
            )
        )
        == expected
    )


def test_matcher_handles_many_similar_names_without_materializing_all_pairs(
    spark, monkeypatch
):
    staged_row_counts = []
    original_init = Stage.__init__

    def init_and_record_count(stage, *args):
        original_init(stage, *args)
        staged_row_counts.append(stage.count)

    monkeypatch.setattr(Stage, "__init__", init_and_record_count)
    companies = [(n, f"Mill {n % 100:02}", f"ap@{n}.example") for n in range(300)]
    customers = make_df(
        spark,
        CUSTOMERS_SCHEMA,
        [
            (n, f"C{n}", name, email, None, None, None, None)
            for n, name, email in companies
        ],
    )
    accounts = make_df(
        spark,
        ACCOUNTS_SCHEMA,
        [(str(n), name, email, None, None, f"C{n}") for n, name, email in companies],
    )
    candidates = find_candidates(accounts, customers)
    matcher = Matcher.fit(candidates, get_manual_links(accounts, customers))
    proposals = matcher.propose(
        complete_candidates(accounts, customers, candidates, matcher)
    )
    assert dict(proposals.collect()) == {str(n): f"C{n}" for n in range(300)}
    assert candidates.count() == 300**2
    assert max(staged_row_counts) <= 10 * 300


def test_count_weighted_fit_matches_fit_on_individual_examples(spark):
    rng = random.Random(5)
    feature_vectors = [[rng.uniform(-1, 1) for _ in range(11)] for _ in range(40)]
    samples = rng.choices(feature_vectors, [1 / (n + 1) for n in range(40)], k=2000)
    rows = [
        (features, "C1", "C1" if rng.random() < (features[0] + 1) / 2 else "C2")
        for features in samples
    ]
    schema = "evidence array<double>, customer_no string, linked_no string"
    unweighted_df = make_df(
        spark, schema, [*rows, ([1.0] * 11, "C1", "C1"), ([-1.0] * 11, "C1", "C2")]
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    expected = LinearModel.fit(
        estimator, unweighted_df, "evidence", F.expr("customer_no = linked_no")
    )
    assert Matcher.fit(
        make_df(spark, schema, rows)
    ).regression.weights == pytest.approx(expected.weights, abs=5e-3)


def test_matcher_recovers_most_manual_links(spark, sample_zone):
    sql = f"""
        SELECT id, CustomerNo FROM ({expected_sql("current_accounts")})
        LEFT JOIN erp_customers ON CustomerNo = upper(trim(customer__no__c))
        WHERE (system_modstamp < '2025-03-01') IS NOT TRUE
    """
    held_out = {
        row["id"]: row["CustomerNo"] for row in run_sql(sample_zone, sql).to_pylist()
    }
    proposals = dict(account_customer_matcher(spark, sample_zone).collect())
    assert proposals.keys() == held_out.keys()
    labelled_pairs = [
        (proposals[account_id], customer_no)
        for account_id, customer_no in held_out.items()
        if customer_no
    ]
    assert fmean(predicted == actual for predicted, actual in labelled_pairs) >= 0.85
    assert (
        fmean(predicted not in (actual, None) for predicted, actual in labelled_pairs)
        <= 0.1
    )


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (column_tag_classifier, 10),
        (run_duration_model, 7),
        (account_customer_matcher, 6),
    ],
)
def test_models_return_a_result_for_every_edge_case_row(
    spark, awkward_zone, job, row_count
):
    assert len(job(spark, awkward_zone).collect()) == row_count
