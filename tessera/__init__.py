"""tessera: triage, reporting, matching and dealing of work-permit request queues on Spark.

Subpackages:

* ``operators``: generic DataFrame operators (distributed ordinals, capped
  first-match classification, round-robin dealing, greedy pool matching,
  zero-filled counts);
* ``functions``: column expressions and small helpers (rules, status lists,
  text and link cleaning, task JSON, status-page cells);
* ``sources``: table readers and upload ingest;
* ``plans``: the batch jobs, each ``job(spark, folder) -> DataFrame``;
* ``streaming``: the Structured Streaming jobs.
"""
