"""Lookups and measures that turn raw values into report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.params import json_document

# Area to tier label; any other area, NULL included, is tier E.
AREA_TIERS = {
    "华北": "A级",
    "华东": "A级",
    "华南": "B级",
    "华中": "B级",
    "西北": "C级",
    "西南": "C级",
    "东北": "D级",
}
DEFAULT_TIER = "E级"

SELF_OPERATED = "self_operated"
THIRD_PARTY = "third_party"


def area_tier(area: Column, tiers: dict[str, str] | None = None, default: str = DEFAULT_TIER) -> Column:
    """Map an area to its tier label by exact match."""
    tiers = AREA_TIERS if tiers is None else tiers
    expr = None
    for label in dict.fromkeys(tiers.values()):
        names = [name for name, tier in tiers.items() if tier == label]
        cond = area.isin(names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def product_status(extend_info: Column) -> Column:
    """Label a product from the numeric ``product_status`` flag in its JSON details.

    0 is self-operated and any other number third-party; a missing, non-JSON or
    non-numeric flag gives NULL.
    """
    flag = F.try_variant_get(json_document(extend_info), "$[0].product_status", "variant")
    number = F.when(F.schema_of_variant(flag).rlike("^(BIGINT|DECIMAL|DOUBLE)"), flag.try_cast("double"))
    return F.when(number == 0, F.lit(SELF_OPERATED)).when(number.isNotNull(), F.lit(THIRD_PARTY))


def share_half_up(part: Column, total: Column) -> Column:
    """``part / total`` rounded half-up to two places, computed in integers; 0 when total is 0."""
    hundredths = F.floor((part * 200 + total) / (total * 2))
    return F.when(total == 0, F.lit(0.0)).otherwise(hundredths / 100.0)


def minutes_half_up(seconds: Column) -> Column:
    """Seconds as minutes, rounded half-up to two places on the exact quotient."""
    return F.floor((seconds * 200 + 60) / 120) / 100.0
