"""Party compositions: line-ups as multisets of classes, ignoring spot order.

A composition is the eight classes sorted ascending (binary order) and joined with
','; repeated classes stay repeated. With the catalog's 4 tank, 3 healer and 10
damage classes in a 2/2/4 party there are 10 x 6 x 715 = 42,900 possible
compositions: multisets of size r from n classes number (n+r-1)! / (r! (n-1)!).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.columns import all_filled, composition
from raidlake.operators.lineups import (
    DEFAULT_RUN_DATE,
    PARTIES_SQL,
    classify_parties_df,
    drop_incomplete,
    latest_fetch,
    pivot_spots,
)
from raidlake.schemas import ROLE_SPOTS, SPOT_COLUMNS
from raidlake.sources import tables


def complete_parties(parties: DataFrame) -> DataFrame:
    return parties.where(all_filled(SPOT_COLUMNS))


def composition_census_df(parties: DataFrame) -> DataFrame:
    full = complete_parties(parties)
    return full.groupBy(composition().alias("composition")).agg(F.count(F.lit(1)).alias("parties"))


def multiset_count(n, r: int):
    """Number of multisets of size ``r`` drawn from ``n`` kinds, as a bigint column."""
    value = F.lit(1).cast("bigint")
    for i in range(1, r + 1):
        value = value * (n + F.lit(i - 1))
    denominator = 1
    for i in range(1, r + 1):
        denominator *= i
    return (value / F.lit(denominator)).cast("bigint")


def composition_coverage_df(parties: DataFrame, catalog: DataFrame, role_spots=ROLE_SPOTS) -> DataFrame:
    """Distinct role line-ups and compositions seen, against the catalog's possible ones."""
    full = complete_parties(parties)
    seen_cols = [
        F.count_distinct(composition(spots)).alias(role) for role, spots in role_spots.items()
    ] + [F.count_distinct(composition()).alias("party")]
    seen = full.agg(*seen_cols)
    seen_long = seen.unpivot([], list(role_spots) + ["party"], "role", "seen")
    sizes = catalog.groupBy("class_role").agg(F.count(F.lit(1)).alias("n"))
    possible_role = None
    for role, spots in role_spots.items():
        term = sizes.where(F.col("class_role") == role).select(
            F.lit(role).alias("role"), multiset_count(F.col("n"), len(spots)).alias("possible")
        )
        possible_role = term if possible_role is None else possible_role.unionByName(term)
    party = possible_role.agg(F.lit("party").alias("role"), F.product("possible").cast("bigint").alias("possible"))
    possible = possible_role.unionByName(party)
    return seen_long.join(possible, "role", "right").select(
        "role", F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("seen"), "possible"
    )


def fetched_parties(roster: DataFrame) -> DataFrame:
    """The complete parties of every report's latest fetch, cleared (``_status`` 1) or not."""
    status = F.max("encounter_status").alias("_status")
    cells = pivot_spots(drop_incomplete(roster), ["report_id", "query_date"], facts=[status])
    return complete_parties(latest_fetch(cells, spots=SPOT_COLUMNS + ["_status"]))


def composition_clear_rate_df(roster: DataFrame) -> DataFrame:
    """Clear rate per composition over every report's latest complete fetch."""
    return fetched_parties(roster).groupBy(composition().alias("composition")).agg(
        F.count(F.lit(1)).alias("parties"),
        F.sum((F.col("_status") == 1).cast("bigint")).alias("cleared"),
    ).withColumn("clear_rate", F.col("cleared") / F.col("parties"))


def class_swap_effect_df(roster: DataFrame) -> DataFrame:
    """Clear rates of two classes in parties that are otherwise equal.

    Parties are counted per composition first. Each composition is then listed under its
    rests, the seven classes left when one class is taken out, so compositions that
    differ in one member meet by an equi-join key and no two parties are ever compared. A
    rest meets each class at most once, so its list is no longer than the class catalog.

    Rates are weighted over the rests by n_a * n_b / (n_a + n_b), which favours rests on
    which both classes were played often.
    """
    classes = F.array_sort(F.array(*SPOT_COLUMNS)).alias("classes")
    counted = fetched_parties(roster).groupBy(classes).agg(
        F.count("*").alias("n"), F.count_if(F.col("_status") == 1).alias("cleared")
    )
    taken = F.transform(F.array_distinct("classes"), lambda one: F.struct(one.alias("class_id"), F.array_position("classes", one).cast("int").alias("at")))
    rests = counted.select("*", F.inline(taken)).select(
        F.concat(F.slice("classes", 1, F.col("at") - 1), F.slice("classes", F.col("at") + 1, len(SPOT_COLUMNS))).alias("rest"),
        F.struct("class_id", "n", "cleared").alias("side"),
    )
    met = rests.groupBy("rest").agg(F.array_sort(F.collect_list("side")).alias("sides")).where(F.size("sides") > 1)
    pairs = met.select("sides", F.posexplode("sides").alias("at", "a")).select(
        "a", F.explode(F.slice("sides", F.col("at") + 2, F.size("sides"))).alias("b")
    )
    weight = F.col("a.n") * F.col("b.n") / (F.col("a.n") + F.col("b.n"))
    rate = lambda side: F.sum(weight * F.col(f"{side}.cleared") / F.col(f"{side}.n")) / F.sum(weight)
    return pairs.groupBy(F.col("a.class_id").alias("class_a"), F.col("b.class_id").alias("class_b")).agg(
        F.count("*").alias("rests"),
        F.sum("a.n").alias("parties_a"),
        F.sum("b.n").alias("parties_b"),
        rate("a").alias("clear_rate_a"),
        rate("b").alias("clear_rate_b"),
    )


def class_pair_counts_df(parties: DataFrame, spots=SPOT_COLUMNS) -> DataFrame:
    """Class pairs sharing a party.

    A party has a fixed eight spots, so it yields at most 28 pairs, one per pair of
    spots i < j with both spots filled.
    """
    pairs = F.array(
        *[
            F.when(
                F.col(a).isNotNull() & F.col(b).isNotNull(),
                F.struct(F.least(a, b).alias("class_a"), F.greatest(a, b).alias("class_b")),
            )
            for a, b in itertools.combinations(spots, 2)
        ]
    )
    exploded = parties.select("report_id", F.explode(F.array_compact(pairs)).alias("p"))
    return exploded.groupBy("p.class_a", "p.class_b").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("report_id").alias("parties")
    )


# ---------------------------------------------------------------- jobs over a folder


def composition_census(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    return composition_census_df(classify_parties_df(tables.party_roster(spark, folder), ds))


def composition_coverage(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    parties = classify_parties_df(tables.party_roster(spark, folder), ds)
    return composition_coverage_df(parties, tables.class_catalog(spark, folder))


def composition_clear_rate(spark: SparkSession, folder: str) -> DataFrame:
    return composition_clear_rate_df(tables.party_roster(spark, folder))


def class_swap_effect(spark: SparkSession, folder: str) -> DataFrame:
    return class_swap_effect_df(tables.party_roster(spark, folder))


def class_pair_counts(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    return class_pair_counts_df(classify_parties_df(tables.party_roster(spark, folder), ds))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

_ALL8 = " AND ".join(f"spot_{k} IS NOT NULL" for k in range(1, 9))
_SORTED8 = "array_to_string(list_sort([" + ", ".join(f"spot_{k}" for k in range(1, 9)) + "]), ',')"

COMPOSITION_CENSUS_SQL = (
    f"SELECT {_SORTED8} AS composition, count(*) AS parties FROM (" + PARTIES_SQL + f") WHERE {_ALL8} GROUP BY 1"
)

COMPOSITION_COVERAGE_SQL = (
    "WITH p AS (SELECT * FROM (" + PARTIES_SQL + f") WHERE {_ALL8}), "
    "n AS (SELECT class_role, count(*) AS n FROM class_catalog GROUP BY 1), "
    "poss AS (SELECT 'tank' AS role, (SELECT n * (n + 1) / 2 FROM n WHERE class_role = 'tank') AS possible "
    "UNION ALL SELECT 'healer', (SELECT n * (n + 1) / 2 FROM n WHERE class_role = 'healer') "
    "UNION ALL SELECT 'dps', (SELECT n * (n + 1) * (n + 2) * (n + 3) / 24 FROM n WHERE class_role = 'dps')), "
    "seen AS (SELECT 'tank' AS role, count(DISTINCT list_sort([spot_1, spot_2])) AS seen FROM p "
    "UNION ALL SELECT 'healer', count(DISTINCT list_sort([spot_3, spot_4])) FROM p "
    "UNION ALL SELECT 'dps', count(DISTINCT list_sort([spot_5, spot_6, spot_7, spot_8])) FROM p "
    f"UNION ALL SELECT 'party', count(DISTINCT {_SORTED8}) FROM p) "
    "SELECT s.role, s.seen, CAST(CASE WHEN s.role = 'party' THEN (SELECT product(possible) FROM poss) "
    "ELSE (SELECT possible FROM poss WHERE poss.role = s.role) END AS BIGINT) AS possible FROM seen s"
)

_FETCHED_PARTIES = """
k AS (SELECT * FROM party_roster WHERE report_id IS NOT NULL AND encounter_status IS NOT NULL
           AND character_id IS NOT NULL AND class_id IS NOT NULL AND class_role IS NOT NULL
           AND party_spot IS NOT NULL AND query_date IS NOT NULL),
l AS (SELECT k.* FROM k JOIN (SELECT report_id, max(query_date) AS q FROM k GROUP BY 1) m
      ON k.report_id = m.report_id AND k.query_date = m.q),
w AS (SELECT report_id, max(encounter_status) AS st,
  """ + ",\n  ".join(f"min(CASE WHEN party_spot = '{k}' THEN class_id END) AS spot_{k}" for k in range(1, 9)) + """
  FROM l GROUP BY report_id)
"""

COMPOSITION_CLEAR_RATE_SQL = "WITH " + _FETCHED_PARTIES + "SELECT " + _SORTED8 + """ AS composition, count(*) AS parties, count(*) FILTER (WHERE st = 1) AS cleared,
       count(*) FILTER (WHERE st = 1) / count(*) AS clear_rate
FROM w WHERE """ + _ALL8 + " GROUP BY 1"

_LIST8 = "[" + ", ".join(f"spot_{k}" for k in range(1, 9)) + "]"

CLASS_SWAP_EFFECT_SQL = "WITH " + _FETCHED_PARTIES + f""", p AS (
  SELECT report_id, st, list_sort({_LIST8}) AS c FROM w WHERE {_ALL8}
), r AS (
  SELECT DISTINCT report_id, st, c[i] AS x, list_concat(c[:i - 1], c[i + 1:]) AS rest FROM p, range(1, 9) AS places(i)
), g AS (
  SELECT rest, x, count(*) AS n, count(*) FILTER (WHERE st = 1) / count(*) AS p FROM r GROUP BY 1, 2
)
SELECT a.x AS class_a, b.x AS class_b, count(*) AS rests, sum(a.n) AS parties_a, sum(b.n) AS parties_b,
       sum(a.n * b.n / (a.n + b.n) * a.p) / sum(a.n * b.n / (a.n + b.n)) AS clear_rate_a,
       sum(a.n * b.n / (a.n + b.n) * b.p) / sum(a.n * b.n / (a.n + b.n)) AS clear_rate_b
FROM g a JOIN g b ON a.rest = b.rest AND a.x < b.x GROUP BY 1, 2
"""

CLASS_PAIR_COUNTS_SQL = (
    "WITH p AS (" + PARTIES_SQL + "), pr AS ("
    + " UNION ALL ".join(
        f"SELECT report_id, least(spot_{i}, spot_{j}) AS class_a, greatest(spot_{i}, spot_{j}) AS class_b FROM p "
        f"WHERE spot_{i} IS NOT NULL AND spot_{j} IS NOT NULL"
        for i, j in itertools.combinations(range(1, 9), 2)
    )
    + ") SELECT class_a, class_b, count(*) AS pairs, count(DISTINCT report_id) AS parties FROM pr GROUP BY 1, 2"
)
