"""Merge the addresses and coordinates of another system, whose ids mean other addresses, into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.numbers import usable
from regatlas.operators import addresses as addr

VALUES = ["latitude", "longitude", "location", "geocoded_at"]


def merge_states(dimension: DataFrame, geocodes: DataFrame, given_dimension: DataFrame,
                 given_geocodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension and the geocode table after taking in a given system's tables.

    Address pairs, compared exactly, tie the two systems together; their ids
    never do.  Stored pairs keep their ids, and all others get new ids that
    neither a stored address nor a stored geocode has.  A stored geocode stays.
    An address without one takes the given coordinates of its pair: the latest,
    of several then those with the highest id.  Merging the same tables again
    changes nothing.
    """
    own = ["address_id", *addr.PAIR]
    arrived = given_geocodes.join(geocodes.select(own), own, "left_anti")
    named = given_dimension.select(addr.PAIR).unionByName(arrived.select(addr.PAIR)).dropna()
    start = max(addr.max_id(dimension), addr.max_id(geocodes, "address_id"))
    merged = dimension.select("id", *addr.PAIR).unionByName(
        addr.assign_address_ids(addr.unseen_pairs(named.distinct(), dimension), start))
    best = (arrived.where(usable(F.col("latitude"), F.col("longitude"))).groupBy(addr.PAIR)
            .agg(F.max_by(F.struct(VALUES), F.struct("geocoded_at", "address_id")).alias("g")))
    added = (best.join(merged, addr.PAIR).select(F.col("id").alias("address_id"), *addr.PAIR, "g.*")
             .join(geocodes.select("address_id"), "address_id", "left_anti"))
    return merged, geocodes.select(*own, *VALUES).unionByName(added.select(*own, *VALUES))
