"""Match CRM accounts to database customers with a model trained on manually linked accounts.

Customers with identical normalized attributes are indistinguishable, so they are deduplicated to the lowest
customer number. An account's candidates are the customers that share a selective blocking key with it, plus all
whose name or street is within an edit distance of two. A logistic regression scores the candidates.

The model weights then give an upper bound on the score of any non-candidate. Wherever that bound could produce the
best match, the account is compared with those customers too, so the proposals equal those of a full cross join.

The number of fuzzy pairs can grow with the product of the table sizes. They are counted or scored in the task
that generates them, and are neither shuffled nor materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.customers.spelling import MAX_EDIT_DISTANCE, find_similar_pairs
from quayside.functions.binding import with_computed_once
from quayside.functions.match_keys import email_key, number_key, phone_key
from quayside.operators.frames import create_literal_df, spread
from quayside.operators.joins import salted_join, tiled_join
from quayside.operators.latest import earliest_per_key
from quayside.operators.linear import LinearModel
from quayside.session import run_concurrently
from quayside.workspace import materialize, scoped_stages, stage

# Legal entity suffixes, which are often omitted or entered inconsistently.
LEGAL_FORMS = (
    "ab",
    "ag",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "kg",
    "llc",
    "ltd",
    "nv",
    "plc",
    "sa",
)
# A blocking key shared by more deduplicated customers than this is too common to be selective.
MAX_BLOCK_SIZE = 4
_REG_PARAM = 0.001
_BLOCKING_ATTRIBUTES = ("email", "phone", "name", "street", "city", "country")
_COMPARED_ATTRIBUTES = (*_BLOCKING_ATTRIBUTES, "full_name", "mail_domain")
_FUZZY_ATTRIBUTES = ("name", "street")
_FEATURE_COUNT = len(_COMPARED_ATTRIBUTES) + len(_FUZZY_ATTRIBUTES) + 1


@dataclass(frozen=True)
class Matcher:
    """Scores candidate pairs of an account ``id`` and a ``customer_no`` by their ``evidence`` feature vector."""

    regression: LinearModel

    @classmethod
    def fit(cls, candidates: DataFrame, links: DataFrame | None = None) -> Matcher:
        """Train on the accounts in ``links``, labeling the linked customer positive and other candidates negative.

        If ``links`` is omitted, the candidates must include their account's ``linked_no``, which avoids a join.
        Two prior examples, one full match and one full mismatch, keep the model usable with few links.
        """
        label = (F.col("customer_no") == F.col("linked_no")).alias("is_right")
        priors = create_literal_df(
            candidates.sparkSession,
            [
                {"evidence": [sign] * _FEATURE_COUNT, "is_right": sign > 0}
                for sign in (1.0, -1.0)
            ],
            "evidence array<double>, is_right boolean",
        )
        linked = candidates if links is None else candidates.join(links, "id")
        examples = stage(
            linked.select("evidence", label)
            .union(priors)
            .groupBy("evidence", "is_right")
            .count()
        )
        # Spark scales the penalty by variances that assume reliability weights. Correct for our frequency weights.
        weight_sum, squared_weight_sum = examples.rows.agg(
            F.sum("count"), F.sum(F.pow("count", 2))
        ).first()
        reg_param = (
            _REG_PARAM
            * (weight_sum - squared_weight_sum / weight_sum)
            / (weight_sum - 1)
        )
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=25, tol=1e-4, weightCol="count"
        )
        regression = LinearModel.fit(
            estimator, examples.rows, "evidence", F.col("is_right")
        )
        examples.discard()
        return cls(regression)

    def propose(self, candidates: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Return each account's top-scoring ``customer_no``, provided it meets ``min_probability``."""
        scored = candidates.select(
            "id", "customer_no", (-self.regression.score()).alias("doubt")
        )
        best_matches = earliest_per_key(scored, ["id"], ["doubt", "customer_no"])
        return best_matches.where(1 / (1 + F.exp("doubt")) >= min_probability).drop(
            "doubt"
        )


def get_manual_links(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``id`` and ``linked_no`` for accounts whose manually entered customer number exists in ``customers``."""
    links = accounts.select("id", number_key("customer__no__c").alias("linked_no"))
    return salted_join(
        links,
        customers.select(F.col("customer_no").alias("linked_no")),
        ["linked_no"],
        "semi",
    )


@scoped_stages
def find_candidates(
    accounts: DataFrame, customers: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Generate candidate pairs by blocking and fuzzy matching. Ids and customer numbers are not used as features.

    Each pair includes its account's ``carry`` columns. The pairs are recomputed on every read
    and can far outnumber the input rows, so filter or aggregate them before any join or write.
    """
    account_df, customer_df = _prepare_match_inputs(accounts, customers, carry)
    # Spark's size estimate ignores the dozens of keys per row, so it would broadcast a side that is far too large.
    blocks = _build_small_blocks(spread(customer_df, "customer_id")).hint("merge")
    key_matches = salted_join(_build_blocking_keys(account_df, "id"), blocks, ["key"])
    pairs = materialize(
        key_matches.groupBy("id", "customer_id").agg(
            F.sum(1 / F.col("size")).alias("rarity")
        )
    )
    account_df, customer_df = (
        df.withColumn("traits", F.col("traits").dropFields("words"))
        for df in (account_df, customer_df)
    )
    joined = salted_join(
        pairs, customer_df.withColumnRenamed("traits", "theirs"), ["customer_id"]
    ).join(account_df, "id")
    block_candidates = joined.select(
        "id",
        "customer_no",
        _comparison_features(F.col("traits"), F.col("theirs"), F.col("rarity")),
        *carry,
    )

    block_customer_ids = pairs.groupBy("id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("partners")
    )
    account, customer = F.col("left"), F.col("right")
    features = _comparison_features(account["traits"], customer["traits"], F.lit(0.0))
    fuzzy_candidates = (
        find_similar_pairs(
            materialize(
                account_df.dropna(subset="id").join(block_customer_ids, "id", "left")
            ),
            customer_df,
            _FUZZY_ATTRIBUTES,
        )
        .where(
            ~F.array_contains(
                F.coalesce(account["partners"], F.array()), customer["customer_id"]
            )
        )
        .select(
            account["id"],
            customer["customer_no"],
            features,
            *(account[name] for name in carry),
        )
    )
    return block_candidates.union(fuzzy_candidates)


@scoped_stages
def complete_candidates(
    accounts: DataFrame,
    customers: DataFrame,
    candidates: DataFrame,
    matcher: Matcher,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return these accounts' best ``find_candidates`` rows, plus any other customer ``matcher`` could rank first.

    Only an account's top-scoring fuzzy-only candidate can be proposed, so its other fuzzy-only ones are dropped.
    Customers are grouped by the null pattern of their attributes (``shape``). An account is compared with all
    customers in a group, unless the group's upper bound is below the threshold or an existing candidate's score.
    """
    account_df, customer_df = _prepare_match_inputs(accounts, customers)
    score = matcher.regression.score()
    meets_threshold = 1 / (1 + F.exp(-score)) >= min_probability
    shares_block = F.col("evidence")[_FEATURE_COUNT - 1] > -1
    eligible = candidates.where(shares_block | meets_threshold).select(
        "id",
        "customer_no",
        "evidence",
        F.when(shares_block, F.col("customer_no")).alias("rare_no"),
        (-score).alias("doubt"),
    )
    pruned = earliest_per_key(
        eligible, ["id", "rare_no"], ["doubt", "customer_no"]
    ).drop("rare_no", "doubt")
    existing_pairs = materialize(pruned).join(account_df, "id", "semi")
    best_scores = existing_pairs.groupBy("id").agg(F.max(score).alias("lead"))
    can_rank_first = meets_threshold & (
        F.col("lead").isNull() | (score >= F.col("lead"))
    )

    null_pattern = F.struct(
        *(
            F.col("traits")[attr].isNotNull().alias(attr)
            for attr in _COMPARED_ATTRIBUTES
        )
    )
    customer_patterns = customer_df.select(
        "customer_no", F.col("traits").alias("theirs"), null_pattern.alias("shape")
    )
    unresolved = materialize(
        account_df.join(best_scores, "id", "left")
        .join(_find_high_frequency_attributes(account_df, customer_df), "id", "left")
        .crossJoin(F.broadcast(customer_patterns.select("shape").distinct()))
        .select(
            "id",
            "traits",
            "lead",
            "shape",
            _best_non_candidate_features(matcher.regression.weights),
        )
        .where(can_rank_first)
        .drop("evidence")
    )
    features = _comparison_features(F.col("traits"), F.col("theirs"), F.lit(0.0))
    joined = tiled_join(unresolved, customer_patterns, ["shape"]).select(
        "id", "customer_no", "lead", "traits", "theirs"
    )
    extra_pairs = (
        with_computed_once(joined, evidence=features)
        .where(can_rank_first)
        .select(*existing_pairs.columns)
    )
    return materialize(
        existing_pairs.union(
            extra_pairs.join(existing_pairs, ["id", "customer_no"], "anti")
        )
    )


def _prepare_match_inputs(
    accounts: DataFrame, customers: DataFrame, carry: Sequence[str] = ()
) -> list[DataFrame]:
    """Return the accounts and the deduplicated customers, each with normalized attributes in ``traits``."""
    address = F.col("billing_address")
    account_attrs = _normalize_attributes(
        "name",
        "billing__email__c",
        "phone",
        address["street"],
        address["city"],
        address["country"],
    )
    customer_attrs = _normalize_attributes(
        "customer_name",
        "e_mail_address",
        "phone_no",
        "address1_line",
        "city_name",
        "country_iso",
    )
    normalized_customers = spread(customers, "customer_id").select(
        "customer_id", "customer_no", customer_attrs
    )
    return run_concurrently(
        accounts.sparkSession,
        lambda: materialize(spread(accounts, "id").select("id", account_attrs, *carry)),
        lambda: materialize(
            earliest_per_key(normalized_customers, ["traits"], ["customer_no"])
        ),
    )


def _build_small_blocks(customer_df: DataFrame) -> DataFrame:
    """Return the ``key``, ``size`` and member customers of each block no larger than ``MAX_BLOCK_SIZE``."""
    window = Window.partitionBy("key")
    ranked = _build_blocking_keys(customer_df, "customer_id").withColumn(
        "rank", F.row_number().over(window.orderBy("customer_id"))
    )
    # One row over the limit is enough to detect an oversized block, so no task shuffles more than that per key.
    blocks = ranked.where(F.col("rank") <= MAX_BLOCK_SIZE + 1).withColumn(
        "size", F.count("*").over(window)
    )
    return blocks.where(F.col("size") <= MAX_BLOCK_SIZE).drop("rank")


def _find_high_frequency_attributes(
    account_df: DataFrame, customer_df: DataFrame
) -> DataFrame:
    """List each account's attributes whose value is shared by more than ``MAX_BLOCK_SIZE`` customers.

    Accounts with no such attribute are omitted.
    """
    entries = ", ".join(f"'{attr}', traits.{attr}" for attr in _COMPARED_ATTRIBUTES)
    values = F.explode(F.expr(f"map({entries})")).alias("trait", "value")
    frequent_values = (
        customer_df.select(values)
        .dropna()
        .groupBy("trait", "value")
        .count()
        .where(F.col("count") > MAX_BLOCK_SIZE)
    )
    matches = salted_join(
        account_df.select("id", values).dropna(),
        frequent_values,
        ["trait", "value"],
        "semi",
    )
    return matches.groupBy("id").agg(F.collect_set("trait").alias("crowded"))


def _normalize_attributes(
    name: str,
    email: str,
    phone: str,
    street: Column | str,
    city: Column | str,
    country: Column | str,
) -> Column:
    def normalize_text(text: Column | str) -> Column:
        return F.nullif(
            F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", ""), F.lit("")
        )

    name_noise_pattern = rf"\([^)]*\)|(?U)\b(?:{'|'.join(LEGAL_FORMS)})\b"
    base_name = F.regexp_replace(
        F.translate(F.lower(name), ".", ""), name_noise_pattern, " "
    )
    return F.struct(
        email_key(email).alias("email"),
        phone_key(phone).alias("phone"),
        normalize_text(base_name).alias("name"),
        normalize_text(street).alias("street"),
        normalize_text(city).alias("city"),
        normalize_text(name).alias("full_name"),
        F.substring_index(email_key(email), "@", -1).alias("mail_domain"),
        normalize_text(country).alias("country"),
        F.coalesce(
            F.regexp_extract_all(base_name, F.lit(r"[\p{L}\p{N}]+"), 0), F.array()
        ).alias("words"),
    ).alias("traits")


def _build_blocking_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Build a blocking ``key`` per combination of non-null attributes, and per name token to tolerate typos."""

    def key_expr(*parts: str) -> str:
        """Build SQL that is null if any part is. Parts are prefixed by name, so a city never matches a street."""
        return "concat(" + ", ".join(f"'|{part}=', {part}" for part in parts) + ")"

    attrs = [f"traits.{attr}" for attr in _BLOCKING_ATTRIBUTES]
    attr_keys = [
        key_expr(*parts)
        for size in range(len(attrs))
        for parts in combinations(attrs, size + 1)
    ]
    token_keys = [
        key_expr("word"),
        key_expr("word", "traits.city"),
        key_expr("word", "traits.street"),
    ]
    keys = F.concat(
        F.expr(
            f"array({', '.join([*attr_keys, key_expr('traits.full_name'), key_expr('traits.mail_domain')])})"
        ),
        F.expr(
            f"flatten(transform(array_distinct(traits.words), word -> array({', '.join(token_keys)})))"
        ),
    )
    key_strings = df.select(id_col, F.explode(keys).alias("text")).dropna()
    return key_strings.select(id_col, F.xxhash64("text").alias("key"))


def _comparison_features(
    account_attrs: Column, customer_attrs: Column, rarity: Column
) -> Column:
    """Build a feature vector with values from 1 (match) to -1 (mismatch), or 0 where either side is null."""

    def edit_similarity(attr: str) -> Column:
        max_length = F.greatest(
            F.length(account_attrs[attr]), F.length(customer_attrs[attr])
        )
        return F.pow(
            1 - F.levenshtein(account_attrs[attr], customer_attrs[attr]) / max_length, 3
        )

    similarities = [
        *(
            (account_attrs[attr] == customer_attrs[attr]).cast("double")
            for attr in _COMPARED_ATTRIBUTES
        ),
        *map(edit_similarity, _FUZZY_ATTRIBUTES),
        1 - 1 / (1 + rarity),
    ]
    return _scale_features(similarities)


def _best_non_candidate_features(weights: list[float]) -> Column:
    """Build the highest-scoring feature vector possible for a non-candidate with the null pattern in ``shape``.

    Such a customer can match the account exactly only on high-frequency (``crowded``) attributes, and its
    edit distance on the fuzzy attributes exceeds ``MAX_EDIT_DISTANCE``.
    """
    account_attrs = F.col("traits")
    min_edits = MAX_EDIT_DISTANCE + 1

    def if_comparable(attr: str, similarity: Column) -> Column:
        return F.when(
            account_attrs[attr].isNotNull() & F.col("shape")[attr],
            F.zeroifnull(similarity.cast("double")),
        )

    upper_bounds = [
        *(
            if_comparable(attr, F.array_contains("crowded", attr))
            for attr in _COMPARED_ATTRIBUTES
        ),
        *(
            if_comparable(
                attr,
                F.pow(1 - min_edits / (F.length(account_attrs[attr]) + min_edits), 3),
            )
            for attr in _FUZZY_ATTRIBUTES
        ),
        F.lit(0.0),
    ]
    return _scale_features(
        [
            bound * int(weight > 0)
            for bound, weight in zip(upper_bounds, weights, strict=True)
        ]
    )


def _scale_features(similarities: list[Column]) -> Column:
    return F.array(
        *(F.zeroifnull(2 * similarity - 1) for similarity in similarities)
    ).alias("evidence")
