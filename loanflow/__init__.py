"""loanflow: Spark DataFrame jobs over loan-origination extracts.

The package turns raw extracts of a loan-application database (application
details, queue visits, statuses, custom fields, parties, companies, ...) into
work-queue and review reports.  Everything is expressed with the DataFrame API
so that Catalyst plans the joins, aggregations and windows and the work scales
out with the cluster.

Layout:

* ``sources``   - declared schemas, readers and the validated loader.
* ``functions`` - column expressions with carefully pinned semantics.
* ``operators`` - reusable DataFrame operators (calendar, queues, applications,
  audits, sketches, graphs, models).
* ``plans``     - the reports and the jobs that store them.
* ``streaming`` - Structured Streaming versions of the incremental views.
"""

__all__ = ["config", "session"]
