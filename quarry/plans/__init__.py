"""The named jobs over the project's tables.

* ``words``          - the article text files (``article_lines``)
* ``pushes``         - the device push warehouse (``push_events``): aggregates, copies, late loads, layout, the partitioned table
* ``push_order``     - positions, top-k, batches, repeatable samples and estimates over pushes
* ``push_user_code`` - user functions over pushes: per row, per partition, per shard, an aggregator, an external sink
* ``push_people``    - pushes joined and co-grouped with people and their changes
* ``push_reports``   - category, device, late-load, latency and open-rate reports
* ``push_devices``   - devices over time, activity sketches, heavy devices, repeatable draws
* ``push_layout``    - the push table stored for quick look-ups
* ``people``         - the people table: grouping, layout and reuse, external storage round trips
* ``people_changes`` - the person change feed: one-shot and day-by-day merges, trails, last changes
* ``people_history`` - versions of people over time, the audit of changes, erasure
* ``person_files``   - person records arriving as JSON lines and as comma-separated lines

Every job is a function ``job(spark, folder, **parameters) -> DataFrame``; most
have their DuckDB reference SQL beside them as a ``<JOB>_SQL`` constant.
"""
