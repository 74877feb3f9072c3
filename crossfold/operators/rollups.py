"""Roll-up consistency: do the regions add up to the states, and the country to the regions?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.operators.facts import CURRENT_FACTS_SQL, monthly_series

# Brazil's 27 federative units and the macro-region each belongs to, as the places are
# written in the sheets.
STATE_REGIONS = {
    "ACRE": "NORTE",
    "AMAPÁ": "NORTE",
    "AMAZONAS": "NORTE",
    "PARÁ": "NORTE",
    "RONDÔNIA": "NORTE",
    "RORAIMA": "NORTE",
    "TOCANTINS": "NORTE",
    "ALAGOAS": "NORDESTE",
    "BAHIA": "NORDESTE",
    "CEARÁ": "NORDESTE",
    "MARANHÃO": "NORDESTE",
    "PARAÍBA": "NORDESTE",
    "PERNAMBUCO": "NORDESTE",
    "PIAUÍ": "NORDESTE",
    "RIO GRANDE DO NORTE": "NORDESTE",
    "SERGIPE": "NORDESTE",
    "DISTRITO FEDERAL": "CENTRO-OESTE",
    "GOIÁS": "CENTRO-OESTE",
    "MATO GROSSO": "CENTRO-OESTE",
    "MATO GROSSO DO SUL": "CENTRO-OESTE",
    "ESPÍRITO SANTO": "SUDESTE",
    "MINAS GERAIS": "SUDESTE",
    "RIO DE JANEIRO": "SUDESTE",
    "SÃO PAULO": "SUDESTE",
    "PARANÁ": "SUL",
    "RIO GRANDE DO SUL": "SUL",
    "SANTA CATARINA": "SUL",
}

# The place that stands for the whole country in the sheets.
NATIONAL = "Tudo"


def _parents() -> dict[str, str]:
    parents = dict(STATE_REGIONS)
    parents.update({region: NATIONAL for region in set(STATE_REGIONS.values())})
    return parents


def _rollup(monthly: DataFrame, parent: F.Column, tolerance: float) -> DataFrame:
    """Each parent place's own volume against the sum over its member places, per product,
    unit and month. Both sides are stacked and aggregated once on the parent, so a parent
    with very many members is combined map-side."""
    none = F.lit(None).cast("double")
    members = monthly.select(
        "product", "unit", "year_month", parent.alias("place"),
        none.alias("reported"), F.col("volume").alias("member_volume"), F.lit(1).alias("is_member"),
    ).where(F.col("place").isNotNull())
    parents = members.select(F.col("place").alias("uf")).distinct()
    own = monthly.join(parents, "uf", "left_semi").select(
        "product", "unit", "year_month", F.col("uf").alias("place"),
        F.col("volume").alias("reported"), none.alias("member_volume"), F.lit(0).alias("is_member"),
    )
    g = own.unionByName(members).groupBy("product", "unit", "year_month", "place").agg(
        F.max("reported").alias("reported"),
        F.sum("member_volume").alias("computed"),
        F.sum("is_member").cast("bigint").alias("members"),
    )
    return g.select(
        "product", "unit", "year_month", "place", "reported", "computed", "members",
        (F.abs(F.col("reported") - F.col("computed")) <= tolerance).alias("matches"),
    )


def _monthly_places(history: DataFrame) -> DataFrame:
    return monthly_series(history).where(F.col("uf").isNotNull()).select(
        "product", "unit", "uf", "year_month", "volume"
    )


def region_rollup_check(history: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per product, unit, month and parent place (a region or the country): the parent's own
    current volume against the sum over its member places, with how many members have rows."""
    parents = _parents()
    parent_of = F.create_map(*[x for k, v in parents.items() for x in (F.lit(k), F.lit(v))])
    return _rollup(_monthly_places(history), F.try_element_at(parent_of, F.col("uf")), tolerance)


# How a municipality is written as a place: "<STATE> - MUNICÍPIO <code>".
MUNICIPALITY_PATTERN = r"^(.+) - MUNICÍPIO .+$"


def municipality_rollup_check(history: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per product, unit, month and state: the state's own current volume against the sum over
    its municipalities (places written ``<STATE> - MUNICÍPIO <code>``)."""
    state = F.nullif(F.regexp_extract(F.col("uf"), MUNICIPALITY_PATTERN, 1), F.lit(""))
    return _rollup(_monthly_places(history), state, tolerance)


_MAPPING_ROWS = ",\n".join(
    "('{}', '{}')".format(k, v) for k, v in sorted(_parents().items())
)

REGION_ROLLUP_CHECK_SQL = CURRENT_FACTS_SQL + f"""
, p(uf, parent) AS (VALUES {_MAPPING_ROWS}),
m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume FROM cur WHERE uf IS NOT NULL GROUP BY ALL),
stacked AS (
    SELECT product, unit, year_month, uf AS place, volume AS reported, NULL::DOUBLE AS member_volume, 0 AS is_member
    FROM m WHERE uf IN (SELECT DISTINCT parent FROM p)
    UNION ALL
    SELECT product, unit, year_month, p.parent, NULL::DOUBLE, volume, 1 FROM m JOIN p USING (uf)
)
SELECT product, unit, year_month, place, max(reported) AS reported, sum(member_volume) AS computed,
       CAST(sum(is_member) AS BIGINT) AS members, abs(max(reported) - sum(member_volume)) <= 1.0 AS matches
FROM stacked GROUP BY product, unit, year_month, place
"""

MUNICIPALITY_ROLLUP_CHECK_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume FROM cur WHERE uf IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT uf, regexp_extract(uf, '^(.+) - MUNICÍPIO .+$', 1) AS parent FROM m
      WHERE regexp_matches(uf, '^(.+) - MUNICÍPIO .+$')),
stacked AS (
    SELECT product, unit, year_month, uf AS place, volume AS reported, NULL::DOUBLE AS member_volume, 0 AS is_member
    FROM m WHERE uf IN (SELECT parent FROM p)
    UNION ALL
    SELECT product, unit, year_month, p.parent, NULL::DOUBLE, volume, 1 FROM m JOIN p USING (uf)
)
SELECT product, unit, year_month, place, max(reported) AS reported, sum(member_volume) AS computed,
       CAST(sum(is_member) AS BIGINT) AS members, abs(max(reported) - sum(member_volume)) <= 1.0 AS matches
FROM stacked GROUP BY product, unit, year_month, place
"""
