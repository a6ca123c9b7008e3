"""Identity resolution for database customers and CRM accounts that share contact data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.match_keys import email_key, number_key, phone_key
from quayside.operators.components import connected_components, describe_components
from quayside.operators.joins import salted_join
from quayside.workspace import materialize, scoped_stages


@scoped_stages
def identity_clusters(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cluster customers and accounts that are transitively linked by email, phone or customer number.

    Each node is linked only to the minimum node with the same identifier. This gives the same connected
    components as linking all pairs, with one edge per node and identifier even under heavy skew. No contact
    data is left in working storage.
    """
    nodes = materialize(
        _build_identity_nodes(
            customers,
            "erp:",
            "customer_no",
            "e_mail_address",
            "phone_no",
            "customer_no",
        ).union(
            _build_identity_nodes(
                accounts, "crm:", "id", "billing__email__c", "phone", "customer__no__c"
            )
        )
    )
    identifiers = nodes.select(
        F.col("node").alias("src"), F.posexplode("identifiers").alias("kind", "value")
    ).dropna()
    min_nodes = identifiers.groupBy("kind", "value").agg(
        F.min("src").alias("dst"), F.count("*").alias("holders")
    )
    edges = salted_join(
        identifiers, min_nodes.where(F.col("holders") > 1), ["kind", "value"]
    )

    clusters = describe_components(connected_components(edges))
    return materialize(
        nodes.select("node")
        .distinct()
        .join(clusters, "node", "left")
        .select(
            F.col("node").alias("member_id"),
            F.coalesce("least_node", "node").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def _build_identity_nodes(
    df: DataFrame,
    prefix: str,
    key_col: str,
    email_col: str,
    phone_col: str,
    number_col: str,
) -> DataFrame:
    identifiers = [email_key(email_col), phone_key(phone_col), number_key(number_col)]
    return df.select(
        F.concat(F.lit(prefix), key_col).alias("node"),
        F.array(*identifiers).alias("identifiers"),
    )
