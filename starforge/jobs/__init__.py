"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

The raw tables are Parquet files named after the inputs they hold
(``play_log``, ``song_files``, ``event_csv``, ``immigration_records``,
``city_demographics``, ``port_codes``, ``code_labels``).  Each job returns a
DataFrame; load jobs also write their tables under a folder they are given,
or under a fresh folder inside the shared checkpoint folder.
"""
