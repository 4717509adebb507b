"""Provider registry analytics on Spark.

Loads the national provider registry, its taxonomy code list and the
deactivation report, and answers questions about them as Spark DataFrame
jobs: provider cohorts by taxonomy code, practices grouped by address,
classification rankings per state, practice-size distributions, daily
physician headcounts from lifecycle dates, registry data-quality views and
the batch report that writes the standard report files.
"""
