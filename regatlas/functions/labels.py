"""Label columns of the registry: origin of registrant and manufacturer, category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The home country as written in the registry, and the two origin labels of the dashboards.
HOME_COUNTRY = "Việt Nam"
DOMESTIC = "Trong nước"
FOREIGN = "Nước ngoài"

# Product category codes of the registry and their names; any other code is unknown.
CATEGORY_NAMES = {
    1: "Hóa dược",
    2: "Dược liệu",
    3: "Vắc xin",
    4: "Sinh phẩm",
    5: "Nguyên liệu làm thuốc",
    6: "Thuốc gia công",
    7: "Thuốc chuyển giao công nghệ",
}
UNKNOWN_CATEGORY = "Không xác định"


def registrant_origin(country: Column, home: str = HOME_COUNTRY) -> Column:
    """Domestic when the registrant country, lower-cased, equals the home country lower-cased.

    No trimming or accent folding; a null country is foreign.
    """
    return F.when(F.lower(country) == F.lit(home.lower()), F.lit(DOMESTIC)).otherwise(F.lit(FOREIGN))


def manufacturing_origin(country: Column, home: str = HOME_COUNTRY) -> Column:
    """Domestic when the manufacturing country equals the home country exactly; null stays null."""
    return (F.when(country.isNull(), F.lit(None).cast("string"))
            .when(country == F.lit(home), F.lit(DOMESTIC))
            .otherwise(F.lit(FOREIGN)))


def category_name(code: Column) -> Column:
    """Vietnamese name of a category code; null for a null code, the unknown label otherwise."""
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for value, name in CATEGORY_NAMES.items():
        expr = expr.when(code == F.lit(value), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_CATEGORY))
