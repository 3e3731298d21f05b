"""welldex: Spark jobs that index an oil-field file archive into per-well dossiers
and turn daily drilling reports (DDR XML) into scored, validated event tables.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and pipeline it.  Python runs on
the executors only to decode XML and YAML documents and to write named files.
"""

__version__ = "0.1.0"
