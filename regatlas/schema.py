"""Column names of the registry export and the schemas of the state tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight export columns every job needs, in export order, with their working names.
REQUIRED_COLUMNS = {
    "sodangky": "registration_no",
    "ngaycapsodangky": "issued_at",
    "ngayhethansodangky": "expires_at",
    "nuocdangky": "registrant_country",
    "tencongtysanxuat": "manufacturer",
    "diachisanxuat": "site_address",
    "nuocsanxuat": "site_country",
    "phanloaithuocenum": "category_code",
}
WORKING_TO_EXPORT = {v: k for k, v in REQUIRED_COLUMNS.items()}

# The seventeen columns of the registry export, in table order.
EXPORT_COLUMNS = [
    "sodangky", "tenthuoc", "hoatchat", "dangbaoche", "dongoi", "ngaycapsodangky",
    "ngayhethansodangky", "congtydangky", "nuocdangky", "tencongtysanxuat", "diachisanxuat",
    "nuocsanxuat", "phanloaithuocenum", "tieuchuan", "tuoitho", "soquyetdinh", "loaded_at",
]

EXPORT_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampNTZType() if c in ("ngaycapsodangky", "ngayhethansodangky", "loaded_at")
                  else T.IntegerType() if c == "phanloaithuocenum" else T.StringType())
    for c in EXPORT_COLUMNS
])

# Address dimension: one row per exact (address, country) pair.
ADDRESS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("diachisanxuat", T.StringType(), False),
    T.StructField("nuocsanxuat", T.StringType(), False),
])

# Stored geocoding results, one row per address id.
GEOCODE_SCHEMA = T.StructType([
    T.StructField("address_id", T.LongType(), False),
    T.StructField("diachisanxuat", T.StringType()),
    T.StructField("nuocsanxuat", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("geocoded_at", T.TimestampNTZType()),
])

# Place lists standing in for the remote lookup service.
PLACE_SCHEMA = T.StructType([
    T.StructField("place", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

# Calls on which the lookup service misbehaves.
FAULT_SCHEMA = T.StructType([
    T.StructField("place", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("outcome", T.StringType(), False),
])

# Lookups that brought no coordinates: not_found (no part of the address is known) or failed (may work later).
MISS_SCHEMA = T.StructType([
    T.StructField("diachisanxuat", T.StringType(), False),
    T.StructField("nuocsanxuat", T.StringType(), False),
    T.StructField("missed_at", T.TimestampNTZType(), False),
    T.StructField("reason", T.StringType(), False),
])
