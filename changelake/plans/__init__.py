"""Named jobs over a folder of captured tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir``
holds one Parquet file (or folder) per table: ``change_records`` (the landed
change topic), ``bus_status`` and ``bus_status_earlier`` (two snapshots of the
source table), ``incoming_reports`` (rows arriving for insertion) and
``lake_versions`` (the stored lake table's version history).
"""
