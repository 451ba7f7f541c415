"""skyledger: a Spark-native launch-registry lake.

The package turns landed deliveries of a launch registry (typed feed tables
and raw JSON response pages) into a checked star schema of one launch fact
and three dimensions, and reports on it. Every step is a DataFrame plan, so
the same code runs on a laptop or on a cluster.

Layout:

* ``sources``    reading feeds and raw JSON pages with declared schemas
* ``functions``  column expressions shared by the jobs
* ``operators``  generic DataFrame operators (normalize, latest-per-key,
                 merge, key checks, ordered prefix sums, connected components)
* ``plans``      the launch star and every report built on it
* ``streaming``  Structured Streaming jobs over the landing tables
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` entry point per job
"""

__version__ = "0.1.0"
