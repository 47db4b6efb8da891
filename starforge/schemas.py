"""Schemas of the raw inputs, the staging tables and the music star."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column types by their Spark SQL names.
_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(),
    "double": DoubleType(), "timestamp": TimestampType(),
    "whole": DecimalType(18, 0),  # decimal(18,0): whole numbers
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` using the type names above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)

# Field names of a raw activity-log line, in the order the log writes them.
LOG_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
              "length", "level", "location", "method", "page", "registration",
              "sessionId", "song", "status", "ts", "userAgent", "userId"]

# Field names of a raw song-file record, in staging order.
SONG_FIELDS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude",
               "artist_location", "artist_name", "song_id", "title", "duration", "year"]

# Columns of an event CSV export, in file order.
EVENT_CSV_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                    "length", "level", "location", "method", "page", "registration",
                    "sessionId", "song", "status", "ts", "userId"]

# The raw log as its JSON lines carry it (numbers as JSON numbers).
RAW_LOG = _schema(
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status bigint, "
    "ts bigint, userAgent string, userId string")

RAW_SONG = _schema(
    "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year bigint")

STAGE_EVENTS_TYPED = _schema(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration whole, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId int")

STAGE_EVENTS_SCHEDULED = _schema(
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length whole, level string, location string, method string, "
    "page string, registration whole, sessionid bigint, song string, status int, "
    "ts bigint, useragent string, userid int")

STAGE_SONGS_TYPED = _schema(
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int")

STAGE_SONGS_SCHEDULED = _schema(
    "num_songs int, artist_id string, artist_latitude whole, "
    "artist_longitude whole, artist_location string, artist_name string, "
    "song_id string, title string, duration whole, year int")

SONGPLAYS = _schema(
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string")

SONGPLAYS_HASHED = _schema(
    "songplay_id string, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string")

USERS = _schema(
    "user_id int, first_name string, last_name string, gender string, level string")

# Plays and versions of users lie in one table; each kind of row leaves the other's columns NULL.
USER_HISTORY = _schema(
    "user_id int, version int, first_name string, last_name string, gender string, level string, "
    "ts bigint, session_id bigint, item_in_session bigint, song string, artist string, log_file string, "
    "valid_from timestamp, valid_to timestamp, plays bigint")

SONGS = _schema(
    "song_id string, title string, artist_id string, year int, duration double")

ARTISTS = _schema(
    "artist_id string, name string, location string, latitude double, longitude double")

TIME = _schema(
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday int")

STAR = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS,
        "time": TIME}
