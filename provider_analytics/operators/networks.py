"""Practice networks: practices connected by shared phones and shared physicians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.operators.registry import row_fingerprint
from provider_analytics.schema import ADDRESS_COLUMNS
from provider_analytics.session import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Adds to each (node, near) the least of the node and all its neighbours.

    The least comes from an aggregation, so a node with very many neighbours
    sends one row per task there.
    """
    least = links.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return links.join(least, "node")


def _distinct_links(nodes: DataFrame) -> DataFrame:
    return nodes.toDF("node", "near").where("node != near").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every node of ``links`` (a, b) with a link.

    Works in rounds of two steps.  First each node hands its larger neighbours
    to its least one, then its smaller neighbours and itself.  No step cuts a
    component apart, and after a number of rounds that grows with the logarithm
    of the longest chain every node is linked to its component's least one only.
    """
    pairs, before = stored(_distinct_links(links.select(F.greatest("a", "b"), F.least("a", "b"))), "component-links"), None
    while True:
        larger = _with_least(pairs.union(pairs.select("near", "node"))).where("near > node").select("near", "least")
        known = _with_least(_distinct_links(larger))
        pairs = stored(_distinct_links(known.select("near", "least").union(known.select("node", "least"))), "component-links")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == before:
            return pairs.select("node", F.col("near").alias("component"))
        before = now


def practice_networks(physicians: DataFrame) -> DataFrame:
    """Each practice with its ``network`` and the number of practices in it.

    Two practices belong together if physician rows at both share a provider
    number or a practice phone, directly or through others.  A network is named
    by its smallest provider number.  Rows without any address or without a
    provider number are left out, and a null or empty phone links nothing.

    The links run between provider numbers: all numbers at one address or one
    phone are linked to the smallest there, never to each other.
    """
    rows = physicians.where(F.coalesce(*ADDRESS_COLUMNS).isNotNull() & F.col("npi").isNotNull())
    phone = F.when(F.col("practice_phone") != "", row_fingerprint(["practice_phone"]))
    shared = rows.select("npi", F.explode(F.array(row_fingerprint(ADDRESS_COLUMNS), phone)).alias("shared")).where("shared is not null").distinct()
    least = shared.groupBy("shared").agg(F.min("npi").alias("least"))
    components = connected_components(shared.join(least, "shared").select(F.col("npi").alias("a"), F.col("least").alias("b")))
    practices = rows.groupBy(*ADDRESS_COLUMNS).agg(F.min("npi").alias("node")).join(components, "node", "left")
    named = practices.select(*ADDRESS_COLUMNS, F.coalesce("component", "node").alias("network"))
    sizes = named.groupBy("network").agg(F.count(F.lit(1)).alias("network_practices"))
    return named.join(sizes, "network").select(*ADDRESS_COLUMNS, "network", "network_practices")
