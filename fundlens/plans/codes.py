"""Code-link analysis: share-class families and multi-hop code resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.graph import connected_components, follow_links
from fundlens.plans.returns import code_inception, relationship_targets
from fundlens.session import checkpoint_root
from fundlens.tables import read_table


def share_class_families(security_main: DataFrame, code_relationship: DataFrame) -> DataFrame:
    """``code, family_id, family_size``: codes linked directly or through any chain of links."""
    edges = (security_main.select(F.col("inner_code").alias("src"), F.col("related_code").alias("dst"))
             .unionByName(code_relationship.select(F.col("inner_code").alias("src"),
                                                   F.col("related_inner_code").alias("dst"))))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("code"),
                                                F.col("component").alias("family_id"), "family_size")


def multi_hop_resolve(fund_archives: DataFrame, code_relationship: DataFrame) -> DataFrame:
    """``inner_code, final_code, hops, cycle``: follow relationship links until an inception date.

    A code moves on while it has archive rows, no inception date and a non-NULL
    link; it moves to its smallest linked code. Walks stop on revisiting a code.
    """
    inception = code_inception(fund_archives)
    links = (inception.where(F.col("inception").isNull()).select("code")
             .join(relationship_targets(code_relationship).where(F.col("related_min").isNotNull()), "code")
             .select("code", F.col("related_min").alias("next_code")))
    starts = fund_archives.select(F.col("inner_code").alias("code")).distinct()
    return follow_links(starts, links).withColumnRenamed("code", "inner_code")


def share_class_families_job(spark, root):
    checkpoint_root(spark)
    return share_class_families(read_table(spark, root, "security_main"), read_table(spark, root, "code_relationship"))


def multi_hop_resolve_code_job(spark, root):
    checkpoint_root(spark)
    return multi_hop_resolve(read_table(spark, root, "fund_archives"), read_table(spark, root, "code_relationship"))
