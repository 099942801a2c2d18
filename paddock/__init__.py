"""paddock: lap timing and trackside weather analytics as Spark DataFrame jobs.

The package ingests landed lap and weather records, repairs and
deduplicates them, aligns laps with weather readings by as-of and interval
joins, audits coverage and quality, and computes descriptive statistics and
models.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

from paddock.session import prepare_session, work_path

__all__ = ["prepare_session", "work_path"]
