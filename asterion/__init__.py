"""Near-Earth-object observation analytics on Spark.

The package turns raw telescope observations (Kafka messages or JSON-lines
files) into an enriched, partitioned lake and reduces that lake to the
monitoring figures an operations dashboard shows: counts per threat level,
the latest state of every object, the highest-risk series and their history.

Layout:

* ``functions``  -- pure ``Column -> Column`` building blocks (physics, draws,
  JSON shape checks, time parsing, labels).
* ``operators``  -- ``DataFrame -> DataFrame`` transforms shared by batch and
  streaming jobs (validation, enrichment, lake reductions, rankings, history).
* ``sources``    -- readers and writers: Kafka, landing files, the JSON lake.
* ``streaming``  -- Structured Streaming jobs built from the same operators.
* ``plans``      -- end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
