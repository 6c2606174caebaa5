"""hirelens: job-postings analytics on Apache Spark.

The package turns stored search-result pages, scraped posting files and a
large public postings dataset into cleaned postings and market reports:
hiring volume, salary distributions, skill demand and pay, skill
co-occurrence and monthly trends, plus flat exports for BI tools.

Layout
------
``functions``  column expressions for the normalisation rules (salaries,
               locations, skills, experience levels, text clean-up).
``sources``    readers for the stored tables and CSV files, the job-card
               extractor for stored pages, and the CSV sinks.
``operators``  DataFrame -> DataFrame cleaning steps and reports.
``plans``      whole jobs (cleaning, dashboard, the two analysis jobs) and
               one entry function per report taking ``(spark, data_dir)``.
``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
