"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per input table (``store_receipts``,
``web_actions``, ``score_receipts``, ``work_calendar``, ``train_features``,
``score_features``).  Every job reads whole tables and returns a DataFrame;
jobs that also write tables, files or models put them under the session's
shared checkpoint folder (see :mod:`couponflow.plans.workspace`).

Where a job's result can be stated in SQL, ``couponflow/jobs/sql/<job>.sql``
holds an independent statement of it over views named after the tables.
"""
