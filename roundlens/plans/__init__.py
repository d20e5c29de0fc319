"""Jobs: read the stored tables from a folder, run operators, write reports.

Each public function takes ``(spark, data_dir)`` plus keyword options and
returns a DataFrame, so it can be scheduled, tested or inspected with
``explain``.  Report-writing jobs write below ``out_dir`` (default: a fresh
folder below the session's shared checkpoint folder).
"""
