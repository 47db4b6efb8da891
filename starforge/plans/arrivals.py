"""The arrivals star: cleaning, dimensions, fact and checks.

Cleaning is data-dependent (columns are dropped by their share of missing
values), so it takes one aggregate pass to decide the schema, then stays lazy.
Every id is derived from the data in a fixed order, so a dimension and the
fact that references it agree even when computed in separate jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.time import WEEKDAY_SUNDAY_1, calendar_parts, sas_date
from starforge.operators.keys import sequence_key
from starforge.operators.profile import (
    dedup_by_key,
    drop_sparse_columns,
    missing_profile,
    sparse_columns,
)
from starforge.operators.quality import (
    CheckFailed,
    check_tables,
    orphan_counts,
)
from starforge.operators.relational import (
    attach_surrogate,
    dedup_few_copies,
    drop_incomplete,
    drop_missing_keys,
    rename_columns,
)

# Raw arrival-record names and their readable fact names.
FACT_NAMES = {
    "cicid": "id", "i94yr": "year", "i94mon": "month", "i94cit": "birth_country_code",
    "i94res": "residence_code", "i94port": "port_code", "i94mode": "arr_mode",
    "i94addr": "state", "depdate": "dep_date", "i94bir": "age", "i94visa": "visa_code",
    "visapost": "visa_post", "entdepa": "arr_flag", "entdepd": "dep_flag",
    "matflag": "match_flag", "biryear": "birth_year", "dtaddto": "stay_until",
    "admnum": "adm_num", "fltno": "flight_num",
}

DEMOGRAPHICS_KEY = ["city", "race", "state_code"]


def clean_arrivals(records: DataFrame, min_rows: int | None = None,
                   threshold: float = 0.7, order: Sequence[str] | None = None) -> DataFrame:
    """Size check, drop mostly-missing columns, drop rows without an id, one row per id.

    With ``min_rows`` the input must have strictly more rows or the step
    fails; the row count comes from the same pass that profiles missing
    values.  A record id with several differing rows keeps one whole row (the
    same one on every run; the first in ``order``, if given).
    """
    rows, missing = missing_profile(records)
    if min_rows is not None and rows <= min_rows:
        raise CheckFailed("min_rows", min_rows, rows)
    kept = records.drop(*sparse_columns(records, threshold, (rows, missing)))
    return dedup_few_copies(drop_missing_keys(kept, ["cicid"]), ["cicid"], order)


def clean_demographics(demographics: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Drop mostly-missing columns, keep one row per (city, race, state_code), then drop incomplete rows.

    Deduplication runs first, so a key whose kept row is incomplete
    disappears even if another copy was complete.
    """
    kept = drop_sparse_columns(demographics, threshold)
    return drop_incomplete(dedup_by_key(kept, DEMOGRAPHICS_KEY))


def dim_visa_type(cleaned: DataFrame) -> DataFrame:
    """Each distinct visa type (NULL included) with an id from 0 in ascending order, NULL first."""
    types = cleaned.select(F.col("visatype").alias("visa_type")).distinct()
    keyed = sequence_key(types, [F.asc_nulls_first("visa_type")], "visa_type_id", start=0)
    return keyed.select("visa_type", "visa_type_id")


def dim_arrival_date(cleaned: DataFrame) -> DataFrame:
    """Each distinct arrival day number with its date and calendar parts (Sunday = 1)."""
    days = cleaned.select("arrdate").distinct()
    date = sas_date("arrdate")
    parts = calendar_parts(date, WEEKDAY_SUNDAY_1, with_hour=False,
                           names=("arr_day", "arr_week", "arr_month", "arr_year", "arr_weekday"))
    shaped = days.select("arrdate", date.alias("arr_date"), *parts)
    keyed = sequence_key(shaped, [F.asc_nulls_first("arrdate")], "id", start=1)
    return keyed.select("arrdate", "arr_date", "arr_day", "arr_week", "arr_month", "arr_year",
                        "arr_weekday", "id")


def dim_port(ports: DataFrame) -> DataFrame:
    """Distinct (port_code, city, state) rows exactly as read."""
    return ports.select("port_code", "city", "state").distinct()


# White space stripped from both ends of port fields: ASCII controls,
# separators and the Unicode space characters (no-break space included).
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def strip_edges(c: str):
    """Text without leading or trailing white space; empty becomes NULL."""
    stripped = F.regexp_replace(F.col(c), _EDGE_SPACE, "")
    return F.when(stripped != "", stripped)


def dim_port_trimmed(ports: DataFrame) -> DataFrame:
    """Distinct port rows after trimming every field; a field left empty is NULL."""
    return ports.select(*[strip_edges(c).alias(c) for c in ("port_code", "city", "state")]).distinct()


def fact_arrivals(cleaned: DataFrame, visa: DataFrame) -> DataFrame:
    """Cleaned records with readable names, the visa type swapped for its id, and the arrival date."""
    named = rename_columns(cleaned, FACT_NAMES)
    with_date = named.withColumn("arr_date", sas_date("arrdate"))
    keyed = attach_surrogate(with_date, visa, "visatype", "visa_type_id", dim_natural="visa_type")
    cols = [c for c in named.columns if c != "visatype"]
    return keyed.select(*cols, "visa_type_id", "arr_date")


def arrivals_fact_dates(cleaned: DataFrame) -> DataFrame:
    """The fact's arrival dates alone: one row per cleaned record."""
    return cleaned.select(sas_date("arrdate").alias("arr_date"))


def dim_demographics(cleaned: DataFrame) -> DataFrame:
    """Cleaned city and race rows, ``state`` named ``state_name``, with an id."""
    named = cleaned.withColumnRenamed("state", "state_name")
    keyed = sequence_key(named, ["city", "state_code", "race"], "id", start=1)
    return keyed.select(*named.columns, "id")


def arrivals_quality_checks(fact: DataFrame, port: DataFrame, date: DataFrame,
                            visa: DataFrame, demographics: DataFrame) -> DataFrame:
    """The eight checks of the arrivals star, as one DataFrame of check rows."""
    return check_tables(
        {"fact": fact, "port": port, "date": date, "visa": visa, "demographics": demographics},
        nulls={"fact_id_null": ("fact", "id"), "port_code_null": ("port", "port_code"),
               "arr_date_null": ("date", "arr_date"), "visa_type_null": ("visa", "visa_type"),
               "state_code_null": ("demographics", "state_code")},
        cardinality={"arr_date_cardinality": ("fact", "arr_date", "equal", "date"),
                     "visa_type_cardinality": ("fact", "visa_type_id", "equal", "visa"),
                     "state_coverage": ("fact", "state", "at_most", "demographics")})


def arrivals_foreign_keys(fact: DataFrame, demographics: DataFrame, port: DataFrame) -> DataFrame:
    """Fact state and port codes with no row in their dimension."""
    return orphan_counts(fact, "state", demographics, "state_code", "state").unionByName(
        orphan_counts(fact, "port_code", port, "port_code", "port_code"))
