"""Arrivals-star jobs over ``immigration_records``, ``city_demographics``,
``port_codes`` and ``code_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import profile
from starforge.operators.quality import enforce
from starforge.operators.relational import rename_columns
from starforge.plans import analytics, loads, summaries
from starforge.plans import arrivals as arr
from starforge.session import materialize, scratch_dir, use_utc
from starforge.sinks.versions import read_latest
from starforge.sinks.writers import load_replace
from starforge.sources.tables import read_table

# A load proceeds only if the raw records exceed this many rows: the monthly extracts hold about
# three million, so fewer mean a truncated one.  Pass ``min_rows`` for smaller deliveries.
MIN_ROWS = 1_000_000


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "immigration_records")


def _demographics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_demographics")


def _ports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "port_codes")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return arr.clean_arrivals(_records(spark, root))


def _cleaned_stored(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records written once to the shared folder, for jobs that read them several times."""
    return materialize(_cleaned(spark, root), "cleaned-arrivals")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    cleaned = _cleaned_stored(spark, root)
    return arr.fact_arrivals(cleaned, arr.dim_visa_type(cleaned))


def _fact_codes(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows under their readable names, without the visa id (for code-only reports)."""
    return rename_columns(_cleaned(spark, root), arr.FACT_NAMES)


def _demo_dim(spark: SparkSession, root: str) -> DataFrame:
    return arr.dim_demographics(_demo_rows(spark, root))


def _demo_rows(spark: SparkSession, root: str) -> DataFrame:
    """The demographics dimension's rows without its id (for reports that do not use it)."""
    return arr.clean_demographics(_demographics(spark, root))


def _reported(raw: DataFrame, cleaned: DataFrame, out: str) -> DataFrame:
    """Store a cleaned table, and beside it the rows and columns before and after cleaning."""
    spark = raw.sparkSession
    load_replace(f"{out}/cleaned", cleaned)
    stored = read_latest(spark, f"{out}/cleaned")
    load_replace(f"{out}/report", profile.cleaning_audit(raw, stored))
    return stored


def clean_arrivals(spark: SparkSession, root: str, min_rows: int = MIN_ROWS,
                   out: str | None = None) -> DataFrame:
    """Arrival records after the size check, sparse-column drop and per-id dedup.

    Written to ``<out>/cleaned``, with the sizes before and after in ``<out>/report``.
    """
    raw = _records(spark, root)
    return _reported(raw, arr.clean_arrivals(raw, min_rows), out or scratch_dir(spark, "clean-arrivals"))


def clean_demographics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """City demographics after the sparse-column drop, per-key dedup and completeness filter.

    Written to ``<out>/cleaned``, with the sizes before and after in ``<out>/report``.
    """
    raw = _demographics(spark, root)
    return _reported(raw, arr.clean_demographics(raw), out or scratch_dir(spark, "clean-demographics"))


def arrivals_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the arrival records before and after cleaning."""
    raw = _records(spark, root)
    return profile.cleaning_audit(raw, arr.clean_arrivals(raw))


def demographics_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the demographics before and after cleaning."""
    raw = _demographics(spark, root)
    return profile.cleaning_audit(raw, arr.clean_demographics(raw))


def dim_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visa types with ids from 0, NULL first."""
    return arr.dim_visa_type(_cleaned(spark, root))


def dim_arrival_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival day numbers with dates and calendar parts."""
    return arr.dim_arrival_date(_cleaned(spark, root))


def dim_port(spark: SparkSession, root: str) -> DataFrame:
    """Distinct port rows exactly as read."""
    return arr.dim_port(_ports(spark, root))


def dim_port_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct port rows with surrounding white space removed."""
    return arr.dim_port_trimmed(_ports(spark, root))


def fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact: readable names, visa type id and arrival date."""
    return _fact(spark, root)


def dim_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned demographics with snake-case names and an id."""
    return _demo_dim(spark, root)


def arrivals_quality_checks(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The eight checks of the arrivals star as rows; with ``strict`` a failure raises."""
    cleaned = _cleaned_stored(spark, root)
    visa = arr.dim_visa_type(cleaned)
    checks = arr.arrivals_quality_checks(
        arr.fact_arrivals(cleaned, visa), arr.dim_port(_ports(spark, root)),
        arr.dim_arrival_date(cleaned), visa, _demo_dim(spark, root))
    if strict:
        enforce(checks, strict=True)
    return checks


def arrivals_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact state and port codes with no row in their dimension."""
    return arr.arrivals_foreign_keys(_fact_codes(spark, root), _demo_rows(spark, root),
                                     arr.dim_port(_ports(spark, root)))


def immigration_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Record ids found in more than one raw row, and how many distinct versions."""
    raw = _records(spark, root)
    present = F.col("cicid").isNotNull() & ~F.isnan("cicid")
    return profile.duplicate_keys(raw, ["cicid"], present)


def demographics_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(city, race, state_code) keys found in more than one raw row."""
    return profile.duplicate_keys(_demographics(spark, root), ["city", "race", "state_code"])


def raw_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of the raw arrival and demographics inputs."""
    return profile.describe_columns(_records(spark, root), "immigration_records").unionByName(
        profile.describe_columns(_demographics(spark, root), "city_demographics"))


def arrivals_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw arrival records."""
    return profile.missing_counts(_records(spark, root))


def arrivals_missing_report(spark: SparkSession, root: str, above_percent: float = 70) -> DataFrame:
    """Raw arrival columns more than ``above_percent`` missing, worst first."""
    return profile.missing_report(_records(spark, root), above_percent)


def demographics_missing_report(spark: SparkSession, root: str,
                                above_percent: float = 0.1) -> DataFrame:
    """Raw demographics columns more than ``above_percent`` missing, worst first."""
    return profile.missing_report(_demographics(spark, root), above_percent)


def arrivals_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per raw arrival column, NULL and NaN counted as values."""
    return profile.distinct_value_counts(_records(spark, root))


def arrivals_approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per raw arrival column (HyperLogLog++)."""
    return profile.distinct_value_counts(_records(spark, root), approximate=True).withColumnRenamed(
        "distinct_values", "approx_distinct")


def monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per calendar month of arrival date.

    Only the arrival date of each fact row matters, so the count runs over
    the cleaned records' dates without building the visa lookup.
    """
    return analytics.monthly_arrivals(arr.arrivals_fact_dates(_cleaned(spark, root)))


def arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state beside population, foreign-born and household size."""
    return analytics.arrivals_by_state(_fact_codes(spark, root), _demo_rows(spark, root))


def arrival_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of arrivals per state with the state's measures."""
    return analytics.arrival_correlations(arrivals_by_state(spark, root))


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact's codes labelled from the code tables."""
    return analytics.decode_arrivals(_fact_codes(spark, root),
                                     read_table(spark, root, "code_labels"))


def arrivals_star_load(spark: SparkSession, root: str, out: str | None = None,
                       min_rows: int = MIN_ROWS) -> DataFrame:
    """Clean, build, check and write the arrivals star; returns the written fact."""
    return loads.load_arrivals_star(_records(spark, root), _ports(spark, root),
                                    _demographics(spark, root),
                                    out or scratch_dir(spark, "arrivals"), min_rows)


def arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of entry with the port's label."""
    return analytics.arrivals_by_port(_fact_codes(spark, root),
                                      read_table(spark, root, "code_labels"))


def arrivals_by_visa_month(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per visa category and calendar month, to follow seasonal travel purposes."""
    return analytics.arrivals_by_visa_month(_records(spark, root), read_table(spark, root, "code_labels"))


def stays_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay and overstays per visa type."""
    return analytics.stays_by_visa_type(_records(spark, root))


def visitors_present(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors are in each state on each day, to plan for demand."""
    return analytics.visitors_present(_records(spark, root))


def arrivals_distinct_to_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approximate distinct values of every arrival column up to each month, from stored monthly summaries."""
    target = out or scratch_dir(spark, "arrival-summaries")
    summaries.summarise_months(_records(spark, root), target, "i94yr", "i94mon")
    return summaries.distinct_to_date(spark, target)
