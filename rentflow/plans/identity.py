"""Renter identity clusters: renters linked by a shared phone or address, taken transitively.

The links form a graph between renters and contact keys (normalised phone digits
and normalised addresses).  Its connected components are found by label
propagation with pointer jumping: every renter starts with its own id as label,
each key takes the smallest label of its renters, each renter the smallest label
of its keys and then the label of its label, until no label changes.  Each step is two aggregations, so a key shared by a huge
number of renters is reduced by partial aggregation rather than expanded into
pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.plans.checks import phone_digits
from rentflow.sources.sinks import finish_run, new_run, saved, write_table

Db = Mapping[str, DataFrame]


def address_key(column: str = "adress"):
    """Address lower-cased with white space runs collapsed and outer white space removed."""
    collapsed = F.trim(F.regexp_replace(F.lower(F.col(column)), r"(?U)\s+", " "))
    return F.when(F.length(collapsed) > 0, collapsed)


def contact_edges(renter: DataFrame) -> DataFrame:
    """(id, key) pairs linking each renter to its phone digits and its address."""
    phones = renter.select("id", F.concat(F.lit("p:"), phone_digits()).alias("key"))
    addresses = renter.select("id", F.concat(F.lit("a:"), address_key()).alias("key"))
    return phones.unionByName(addresses).where(F.col("key").isNotNull()).distinct()


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component (``id``, ``label``).

    Each round pulls the smallest label across every key, then lets each node jump
    to its label's own label (pointer jumping), which shortens long chains to a
    logarithmic number of rounds.  Labels only ever decrease and stay inside their
    component, so the loop ends when no label moved.  Labels are as many as nodes, but
    compress so well that Spark might take them for a small table: the hints keep them
    from being gathered on the driver.
    """
    labels = saved(nodes.select("id", F.col("id").alias("label")), "labels").hint("merge")
    edges = saved(edges, "edges").hint("merge")
    while True:
        key_label = edges.join(labels, on="id").groupBy("key").agg(F.min("label").alias("key_label"))
        pulled = edges.join(key_label, on="key").groupBy("id").agg(F.min("key_label").alias("pulled"))
        stepped = labels.join(pulled, on="id", how="left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"))
        via = stepped.select(F.col("id").alias("label"), F.col("label").alias("_via"))
        jumped = saved(stepped.join(via, on="label", how="left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label"), "_old"), "labels")
        labels = jumped.drop("_old").hint("merge")
        if jumped.where(F.col("label") < F.col("_old")).isEmpty():
            return labels


def renter_identity_clusters(db: Db) -> DataFrame:
    """Per renter: the smallest id of its cluster and the cluster's size."""
    renter = db["renter"].select("id", "phone", "adress")
    labels = connected_labels(contact_edges(renter), renter.select("id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, on="label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def _first_known(column: str):
    """The stored value of the smallest id where it is not NULL."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("id"))).alias(column)


def merged_renters(db: Db) -> dict[str, DataFrame]:
    """The tables renter, legal_person, private_person and rent_doc with every customer's records merged into one.

    The smallest id of a cluster stays and takes each value from the smallest id that has
    one.  Subtypes and documents of ids that are no renter stay as they are.
    """
    clusters = saved(renter_identity_clusters(db), "clusters").hint("merge")
    renter = db["renter"].join(clusters, on="id").groupBy("cluster_id").agg(*map(_first_known, ("cat_number", "adress", "phone")))
    tables = {"renter": renter.withColumnRenamed("cluster_id", "id").select(db["renter"].columns)}
    for name, column in (("legal_person", "firm_name"), ("private_person", "fio")):
        own = db[name].join(clusters, on="id").groupBy("cluster_id").agg(_first_known(column)).withColumnRenamed("cluster_id", "id")
        tables[name] = own.unionByName(db[name].select("id", column).join(clusters, on="id", how="left_anti"))
    moved = clusters.where("id <> cluster_id").select("id", "cluster_id")
    tables["rent_doc"] = db["rent_doc"].join(moved, on="id", how="left").withColumn("id", F.coalesce("cluster_id", "id")) \
        .select(db["rent_doc"].columns)
    tables["sizes"] = clusters.where("id = cluster_id").select("id", F.col("cluster_size").alias("merged"))
    return tables


def merge_duplicate_renters(db: Db, out: str) -> DataFrame:
    """Write ``merged_renters`` to a new run under ``out``; per remaining renter, its details and what it stands for."""
    run, tables = new_run(out), merged_renters(db)
    sizes = tables.pop("sizes")
    written = {name: write_table(table, run, name) for name, table in tables.items()}
    finish_run(sizes.sparkSession, run)
    documents = written["rent_doc"].groupBy("id").agg(F.count(F.lit(1)).alias("documents"))
    return written["renter"].join(sizes, on="id").join(written["legal_person"], on="id", how="left") \
        .join(written["private_person"], on="id", how="left").join(documents, on="id", how="left").select(
            "id", "merged", "cat_number", "adress", "phone", "firm_name", "fio",
            F.coalesce("documents", F.lit(0)).cast("long").alias("documents"))
