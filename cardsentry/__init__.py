"""Card-transaction warehouse load and fraud detection on Spark.

Subpackages:

* ``functions`` — column expressions that clean raw file text;
* ``sources`` — scans of the daily files, source snapshots, landing-folder discovery;
* ``operators`` — merges, fraud rules, integrity checks, quality and analytic reports;
* ``plans`` — warehouse states and the day-by-day load with its ledger;
* ``streaming`` — the same work driven by Structured Streaming.
"""
