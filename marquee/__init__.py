"""marquee: a Spark-native loader and auditor for a nested movie catalog.

Raw documents land as nested records; the jobs in :mod:`marquee.plans` move
them through a keyed, date-partitioned bronze table into a flattened silver
table, quarantine and repair bad values, track a status per row, flag
duplicate records, and publish genre and language lookups and a movie-genre
junction.  Everything is expressed with DataFrame operations so that the work
is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
