"""Stage raw JSON log lines by a list of field paths, with broken lines set aside.

Every line is parsed once.  Good lines and those set aside go to two folders of one write, so the
load neither fails on a broken line nor loses it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans import music
from starforge.sinks.versions import read_latest
from starforge.sinks.writers import write_partitioned

# Where the raw log keeps each staged column.
LOG_PATHS = {field: f"$.{field}" for field in schemas.LOG_FIELDS}
MALFORMED, MISFIT = "malformed", "misfit"


def extract_fields(lines: DataFrame, paths: Mapping[str, str], numbers: Mapping[str, str]) -> DataFrame:
    """``lines`` (with the JSON text ``value``) and a text column per path, and ``problem``.

    A line that isn't one whole JSON object, or that has a field twice, is malformed.  A line whose column named
    in ``numbers`` has a value that isn't of the type given there is a misfit.  Other lines have no
    problem; a field that a line lacks is NULL.  Names are matched with their case.
    """
    # In brackets, text behind the object is an error too, or a second element.
    parsed = lines.withColumn("__json", F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))))
    field = lambda path: F.try_variant_get("__json", "$[0]" + path.removeprefix("$"), "string")
    found = parsed.withColumns({column: field(path) for column, path in paths.items()})
    whole = (F.col("__json").isNotNull() & F.col("value").rlike(r"^\s*\{")
             & F.try_variant_get("__json", "$[1]", "variant").isNull())
    fits: Column = F.lit(True)
    for column, kind in numbers.items():
        fits = fits & (F.col(column).isNull() | F.col(column).try_cast(kind).isNotNull())
    problem = F.when(~F.coalesce(whole, F.lit(False)), MALFORMED).when(~fits, MISFIT)
    return found.withColumn("problem", problem).drop("__json")


def stage_log_lines(lines: DataFrame, out: str, paths: Mapping[str, str] = LOG_PATHS) -> DataFrame:
    """Stage log lines (``log_file`` and ``value``) typed, replacing what was staged before.

    ``paths`` gives the place of every raw log field.  Returns one row per file: its lines, and how
    many of them were loaded, malformed or misfits.  The tables are read by ``staged_events`` and
    ``lines_set_aside``.
    """
    found = extract_fields(lines, paths, {"ts": "bigint"})
    typed = music.stage_events_typed(found, keep_log_file=True, keep=["value", "problem"])
    aside = F.col("problem").isNotNull()
    write_partitioned(typed.withColumn("value", F.when(aside, F.col("value"))).withColumn("set_aside", aside.cast("int")),
                      f"{out}/log_lines", ["set_aside"], layout="in place")
    of = lambda problem: F.count_if(F.col("problem").eqNullSafe(problem))
    return read_latest(lines.sparkSession, f"{out}/log_lines").groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), of(None).alias("loaded"), of(MALFORMED).alias(MALFORMED), of(MISFIT).alias(MISFIT))


def staged_events(spark: SparkSession, out: str) -> DataFrame:
    """The good lines, as ``stage_events_typed`` gives them."""
    return read_latest(spark, f"{out}/log_lines").where("set_aside = 0").select(*schemas.STAGE_EVENTS_TYPED.fieldNames())


def lines_set_aside(spark: SparkSession, out: str) -> DataFrame:
    """Every other line as it was read, with its file and problem."""
    return read_latest(spark, f"{out}/log_lines").where("set_aside = 1").select("log_file", "problem", F.col("value").alias("line"))
