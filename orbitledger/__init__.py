"""orbitledger: Spark jobs for running and reporting on satellite-scene processing campaigns.

The library turns a catalog of scene metadata locations into typed scene tables, works out
which scenes need processing, retrying or reprocessing, applies worker reports to a job
ledger, reports on status, workers, run times and cloud cover mined from the job log, and
purges datasets together with their lineage and cached summaries.

Every operator is a plain ``DataFrame -> DataFrame`` function (see ``orbitledger.operators``);
``orbitledger.plans`` holds ready-made jobs that read a folder of tables and run one report or
ledger change end to end; ``orbitledger.streaming`` holds the incremental versions.
"""

__version__ = "0.1.0"
