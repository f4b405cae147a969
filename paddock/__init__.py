"""paddock: motor-racing analytics on Spark.

The library turns timing-service snapshots, archived session sheets, fan posts
and weather responses into analysis tables, and trains and serves lap-time
models. Every job is a DataFrame transformation, so the same code runs in batch
and in Structured Streaming.

Layout:

* ``paddock.functions`` - Column builders (parsing, cleaning, keys, rounding).
* ``paddock.operators`` - DataFrame -> DataFrame steps, one per job stage.
* ``paddock.sources``   - table loading, message envelopes and sinks.
* ``paddock.plans``     - whole jobs that read the input tables from a folder.
* ``paddock.streaming`` - the continuous versions of the jobs.
"""

__version__ = "0.1.0"
