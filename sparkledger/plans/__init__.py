"""Batch jobs and reports, grouped by business area.

Each job takes `(spark, inputs)` and returns its main result. Jobs that write also take `output` and
publish all their tables there in a single release. The adjacent `<name>.sql` file defines the same
result in plain SQL, and the tests validate each job against it.
"""
