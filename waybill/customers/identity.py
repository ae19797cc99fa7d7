"""Identity resolution: cluster accounts that share an email or an address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.components import connected_components
from waybill.operators.joins import null_safe_join
from waybill.plans.silver import with_standard_names


def identity_clusters(bronze: DataFrame) -> DataFrame:
    """Return each account's cluster ID (the minimum customer ID in the cluster) and cluster size.

    Accounts are linked transitively. Each account gets an edge only to the minimum customer ID for
    each of its contacts, so the edge count stays linear even if millions of accounts share a contact.
    Emails and addresses pass through shuffles but are never written to a table.
    """
    lines = with_standard_names(bronze).where(F.isnotnull("customer_id"))
    email, street, zipcode = (
        F.lower(F.trim(f"customer_{name}")) for name in ("email", "street", "zipcode")
    )
    match_keys = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when((street != "") & (zipcode != ""), F.array(street, zipcode)),
    )
    contacts = (
        lines.select(
            "customer_id", "customer_email", "customer_street", "customer_zipcode"
        )
        .distinct()
        .select("customer_id", F.explode(match_keys).alias("contact"))
        .where(F.isnotnull("contact"))
    )
    min_id_by_contact = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_user")
    )
    edges = null_safe_join(contacts, min_id_by_contact, ["contact"]).select(
        "customer_id", "first_user"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    accounts = (
        lines.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    return null_safe_join(accounts, cluster_sizes, ["cluster_id"], "left").fillna(
        1, "cluster_size"
    )
