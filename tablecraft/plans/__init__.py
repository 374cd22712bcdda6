"""Reports and jobs: each module holds DataFrame-level reports and ``*_job(spark, folder)`` runners.

``transit``, ``epidemic`` and ``cleaning`` hold the three report families;
``networks`` the graph reports; ``ingest``, ``incremental`` and ``publish`` the
jobs that load, maintain and write tables; ``forecast`` and ``pricing`` the
model-based reports; ``building_blocks`` one example per relational step. Each
``*_sql`` module states the same results in SQL for the tests.
"""
