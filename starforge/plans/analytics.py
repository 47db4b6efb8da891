"""Reports over the stars: top plays, hourly activity, per-file audit, arrivals by state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import nan_to_null, parse_int
from starforge.functions.time import (
    datetime_text,
    epoch_ms_to_timestamp,
    epoch_seconds_text,
    sas_date,
    utc_date,
)
from starforge.operators.relational import BROADCAST_MAX_ROWS, filter_plays, sort_bounded


def top_played(counts: DataFrame, dim: DataFrame, key: str, label: str,
               label_as: str, k: int) -> DataFrame:
    """The ``k`` keys with the most plays, ranked, with a label from ``dim``.

    ``counts`` has (key, plays).  Ties on plays are broken by ascending key so
    every rank is distinct.  Only the k winners (a bounded set) are broadcast
    to pick up labels; the dimension is not shuffled.
    """
    order = [F.desc("plays"), F.asc(key)]
    top = counts.where(F.col(key).isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    labels = dim.select(key, F.col(label).alias(label_as))
    return sort_bounded(labels.join(F.broadcast(ranked), key)
                        .select("rank", key, label_as, F.col("plays").cast("long").alias("plays")),
                        "rank")


def top_played_in_fact(songplays: DataFrame, dim: DataFrame, key: str, label: str,
                       label_as: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL ``key`` values of any songplays fact, labelled."""
    counts = (songplays.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_played(counts, dim, key, label, label_as, k)


def plays_by_hour(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day of a songplays fact."""
    return (songplays.groupBy(F.hour("start_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("plays"),
                 F.count_distinct("user_id").cast("long").alias("users")))


def log_file_counts(log: DataFrame) -> DataFrame:
    """Per log file: lines, plays, lines earlier than the file's date, and ts range."""
    file_date = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    late = utc_date("ts") < file_date
    return (log.groupBy("log_file")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_if(F.col("page") == "NextSong").cast("long").alias("plays"),
                 F.count_if(late).cast("long").alias("late_lines"),
                 F.min("ts").cast("long").alias("first_ts"),
                 F.max("ts").cast("long").alias("last_ts")))


def play_time_text(log: DataFrame) -> DataFrame:
    """Each distinct play instant as whole epoch seconds and UTC date-time text."""
    instants = filter_plays(log).select(F.col("ts").cast("long").alias("ts")).distinct()
    return instants.select("ts", epoch_seconds_text("ts").alias("epoch_seconds"),
                           datetime_text("ts").alias("datetime_text"))


def monthly_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals per calendar (year, month) of the arrival date; NULL dates form one row."""
    return (fact.groupBy(F.year("arr_date").cast("int").alias("arr_year"),
                         F.month("arr_date").cast("int").alias("arr_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("arrivals")))


def city_figures(demographics: DataFrame) -> DataFrame:
    """One row per (city, state_code): city-level figures repeat on each race row, so take one."""
    pick = F.min(F.struct("total_population", "foreign_born", "average_household_size"))
    return (demographics.groupBy("city", "state_code").agg(pick.alias("f"))
            .select("city", "state_code", "f.total_population", "f.foreign_born",
                    "f.average_household_size"))


def arrivals_by_state(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per state beside the state's population, foreign-born and household size.

    Both sides are reduced to one row per state before they meet, so the join
    moves a few rows per state however large the fact is.
    """
    arrivals = (fact.where(F.col("state").isNotNull()).groupBy("state")
                .agg(F.count(F.lit(1)).cast("long").alias("arrivals")))
    states = (city_figures(demographics).groupBy(F.col("state_code").alias("state"))
              .agg(F.count(F.lit(1)).cast("long").alias("cities"),
                   F.sum("total_population").cast("long").alias("total_population"),
                   F.sum("foreign_born").cast("long").alias("foreign_born"),
                   F.avg("average_household_size").cast("double").alias("average_household_size")))
    return (arrivals.join(states, "state", "left")
            .select("state", "arrivals", F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
                    "total_population", "foreign_born", "average_household_size"))


def arrival_correlations(by_state: DataFrame,
                         measures: Sequence[str] = ("total_population", "foreign_born",
                                                    "average_household_size")) -> DataFrame:
    """Pearson correlation of arrivals with each measure over states that have cities.

    NULL when fewer than two states carry the measure or either side is
    constant; no division error arises.
    """
    rows = by_state.where(F.col("cities") > 0)
    aggs = []
    for i, m in enumerate(measures):
        x = F.when(F.col(m).isNotNull(), F.col("arrivals").cast("double"))
        y = F.col(m).cast("double")
        aggs += [F.count(y).cast("long").alias(f"n{i}"),
                 F.covar_samp(x, y).alias(f"c{i}"),
                 F.stddev_samp(x).alias(f"sx{i}"), F.stddev_samp(y).alias(f"sy{i}")]
    one = rows.agg(*aggs)
    entries = []
    for i, m in enumerate(measures):
        denom = F.col(f"sx{i}") * F.col(f"sy{i}")
        corr = F.when((F.col(f"n{i}") >= 2) & (denom > 0), F.col(f"c{i}") / denom)
        entries.append(F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("n_states"),
                                corr.cast("double").alias("correlation")))
    return one.select(F.inline(F.array(*entries)))


def code_text(c) -> "F.Column":
    """A numeric code as whole-number digits (438.0 gives '438'); NULL or NaN give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull() & ~F.isnan(col), col.cast("long").cast("string"))


def code_lookup(labels: DataFrame, code_set: str, alias: str) -> DataFrame:
    """(code, label) of one code set, labels trimmed of surrounding white space."""
    trimmed = F.regexp_replace("label", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return (labels.where(F.col("code_set") == code_set)
            .groupBy(F.col("code").alias(f"__code_{alias}"))
            .agg(F.min(trimmed).alias(alias)))


def decode_codes(df: DataFrame, column: str, lookup: DataFrame, alias: str,
                 default: str | None = None, broadcast: bool = True) -> DataFrame:
    """Add ``alias``: the label of ``column`` from a ``code_lookup``.

    An unlisted non-NULL code gives ``default`` (NULL unless given); a NULL
    code gives NULL.  With ``broadcast`` (for a code table of checked size)
    the fact is not shuffled.
    """
    side = F.broadcast(lookup) if broadcast else lookup
    joined = df.join(side, df[column] == F.col(f"__code_{alias}"), "left")
    if default is not None:
        joined = joined.withColumn(alias, F.when(F.col(column).isNotNull(),
                                                 F.coalesce(F.col(alias), F.lit(default))))
    return joined.drop(f"__code_{alias}")


def decode_arrivals(fact: DataFrame, labels: DataFrame,
                    plan: Mapping[str, tuple] | None = None) -> DataFrame:
    """Label the country, port, mode, state and visa codes of the arrivals fact."""
    coded = fact.select(
        "id",
        code_text("birth_country_code").alias("__birth"),
        code_text("residence_code").alias("__residence"),
        F.col("port_code").alias("__port"),
        code_text("arr_mode").alias("__mode"),
        F.col("state").alias("__state"),
        code_text("visa_code").alias("__visa"))
    plan = plan or {
        "birth_country": ("__birth", "country", None),
        "residence_country": ("__residence", "country", None),
        "port": ("__port", "port", None),
        "arrival_mode": ("__mode", "mode", None),
        "state_name": ("__state", "state", "other"),
        "visa_category": ("__visa", "visa", None),
    }
    small = labels.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    out = coded
    for alias, (column, code_set, default) in plan.items():
        out = decode_codes(out, column, code_lookup(labels, code_set, alias), alias, default,
                           broadcast=small)
    return out.select("id", *plan.keys())


def daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC day of play: plays, distinct listeners and sessions, and paid plays."""
    plays = filter_plays(log).select(
        utc_date("ts").alias("play_date"), parse_int(F.col("userId").cast("string")).alias("user_id"),
        F.col("sessionId").alias("session_id"), F.col("level"))
    return (plays.groupBy("play_date")
            .agg(F.count(F.lit(1)).cast("long").alias("plays"),
                 F.count_distinct("user_id").cast("long").alias("users"),
                 F.count_distinct("session_id").cast("long").alias("sessions"),
                 F.count_if(F.col("level") == "paid").cast("long").alias("paid_plays")))


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session) of plays: plays, distinct songs, first and last play instant.

    Distinct songs are counted by grouping (session, song) first, so a very
    long session is combined map-side instead of gathered into one task.
    """
    plays = filter_plays(log).select(
        parse_int(F.col("userId").cast("string")).alias("user_id"),
        F.col("sessionId").alias("session_id"), "song", "ts")
    per_song = (plays.groupBy("user_id", "session_id", "song")
                .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"),
                     F.max("ts").alias("last")))
    return (per_song.groupBy("user_id", "session_id")
            .agg(F.sum("n").cast("long").alias("plays"),
                 F.count("song").cast("long").alias("songs"),
                 epoch_ms_to_timestamp(F.min("first")).alias("first_play"),
                 epoch_ms_to_timestamp(F.max("last")).alias("last_play")))


def arrivals_by_port(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals per port code with the port's label; unlisted codes keep a NULL label."""
    counts = (fact.where(F.col("port_code").isNotNull()).groupBy("port_code")
              .agg(F.count(F.lit(1)).cast("long").alias("arrivals")))
    small = labels.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    named = decode_codes(counts, "port_code", code_lookup(labels, "port", "port"), "port",
                         broadcast=small)
    return named.select("port_code", "port", "arrivals")


def catalog_conflicts(catalog: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Catalog ids whose records disagree: ``records`` rows and ``versions`` distinct tuples.

    Exact copies of a record (the same file listed twice) count as one
    version, so only ids with genuinely different details are reported.
    """
    from starforge.operators.profile import duplicate_keys
    projected = catalog.where(F.col(key).isNotNull()).select(key, *columns)
    return (duplicate_keys(projected, [key])
            .where(F.col("versions") > 1)
            .select(key, F.col("rows").alias("records"), "versions"))


def _with_id(records: DataFrame) -> DataFrame:
    return records.where(F.col("cicid").isNotNull() & ~F.isnan("cicid"))


def arrivals_by_visa_month(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct arrivals per visa category and calendar month of arrival, with the category's label."""
    date = sas_date("arrdate")
    counts = (_with_id(records)
              .groupBy(nan_to_null("i94visa").alias("visa_code"), F.year(date).alias("arr_year"),
                       F.month(date).alias("arr_month"))
              .agg(F.count_distinct("cicid").alias("arrivals")))
    named = decode_codes(counts.withColumn("code", code_text("visa_code")), "code",
                         code_lookup(labels, "visa", "visa_category"), "visa_category", broadcast=False)
    return named.select("visa_code", "visa_category", "arr_year", "arr_month", "arrivals")


def stays_by_visa_type(records: DataFrame) -> DataFrame:
    """Arrivals, departures, mean stay in days and overstays per visa type.

    An overstay left after the date in ``dtaddto`` (MMddyyyy); other text there sets no limit.
    """
    arrivals = _with_id(records).select(
        "cicid", "visatype", nan_to_null("arrdate").alias("arrdate"),
        nan_to_null("depdate").alias("depdate"), "dtaddto").distinct()
    digits = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.col("dtaddto"))
    until = F.concat_ws("-", F.substring(digits, 5, 4), F.substring(digits, 1, 2),
                        F.substring(digits, 3, 2)).try_cast("date")
    stay = F.datediff(sas_date("depdate"), sas_date("arrdate"))
    return (arrivals.groupBy(F.col("visatype").alias("visa_type"))
            .agg(F.count(F.lit(1)).alias("arrivals"), F.count(stay).alias("departed"),
                 F.avg(stay).alias("mean_stay_days"),
                 F.count_if(sas_date("depdate") > until).alias("overstays")))


def visitors_present(records: DataFrame) -> DataFrame:
    """Visitors in each state on each day from arrival to departure, both days included.

    Stays without both dates, or that end before they begin, are left out; repeated records are one
    stay.  Only comings and goings per day are summed, so a long stay costs no more than a short one.
    """
    stays = _with_id(records).select(
        "cicid", F.col("i94addr").alias("state"), sas_date("arrdate").alias("arrived"),
        sas_date("depdate").alias("departed")).where(F.col("departed") >= F.col("arrived")).distinct()
    moves = stays.select("state", F.explode(F.array(
        F.struct(F.col("arrived").alias("day"), F.lit(1).alias("arriving"), F.lit(0).alias("leaving")),
        F.struct(F.col("departed").alias("day"), F.lit(0).alias("arriving"), F.lit(1).alias("leaving")))).alias("move"))
    days = moves.groupBy("state", "move.day").agg(
        F.sum("move.arriving").alias("arriving"), F.sum("move.leaving").alias("leaving"))
    in_order = Window.partitionBy("state").orderBy("day")
    staying = F.sum(F.col("arriving") - F.col("leaving")).over(in_order)
    counted = days.select("*", staying.alias("staying"), F.lead("day").over(in_order).alias("next"))
    # Days on which nobody comes or goes follow the last day on which someone did.
    until = F.when(F.col("staying") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    moved = F.col("date") == F.col("day")
    return (counted.withColumn("date", F.explode(F.sequence("day", until)))
            .select("state", F.col("date").alias("day"),
                    (F.col("staying") + F.when(moved, F.col("leaving")).otherwise(0)).alias("present"),
                    F.when(moved, F.col("arriving")).otherwise(0).alias("arriving"),
                    F.when(moved, F.col("leaving")).otherwise(0).alias("leaving")))
